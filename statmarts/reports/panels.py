"""Datasets for the dashboard's five charts. ``row_no`` is the order in which bars are drawn."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmarts.functions.aggregates import latest_value, sum_or_zero
from statmarts.functions.text import last_word
from statmarts.marts.pitching import ERA_ORDER
from statmarts.operators.ranking import top_n, top_n_with_rank

# Labour events annotated on the salary chart: a strike and two collective bargaining agreements.
LABOUR_EVENTS = {1994: "Strike", 2002: "CBA", 2011: "CBA"}

# Lower bounds of the chart's second and third earned run average (ERA) bands.
ERA_THRESHOLDS = (2.5, 3.0)


def event_of_year(events: Mapping[int, str] = LABOUR_EVENTS) -> Column:
    """Return the event name for a row's ``yearid``, or null if there is none."""
    event = F.lit(None).cast("string")
    for year, name in events.items():
        event = F.when(F.col("yearid") == year, name).otherwise(event)
    return event.alias("event")


def salary_growth(
    salary_by_year: DataFrame, events: Mapping[int, str] = LABOUR_EVENTS
) -> DataFrame:
    """Return the average salary for each year with salary data, annotated with events."""
    return salary_by_year.select("yearid", "avg_salary_millions", event_of_year(events))


def hr_leader_bars(
    hr_leaders: DataFrame, n: int = 15, milestone: int = 700
) -> DataFrame:
    """Return the top ``n`` home-run hitters in reverse rank order, banded by ``milestone``."""
    bars = top_n_with_rank(
        hr_leaders.filter(F.col("rank") <= n), ["rank desc"], n, "row_no"
    )
    band = F.when(F.col("career_hr") >= milestone, f"{milestone}+ HR")
    band = band.otherwise(f"< {milestone} HR")
    return bars.select("row_no", "rank", "player_name", "career_hr", band.alias("band"))


def era_band(cuts: tuple[float, float] = ERA_THRESHOLDS) -> Column:
    """Bucket ``era`` into bands. The highest band includes nulls and the upper threshold itself."""
    low, high = cuts
    return (
        F.when(F.col("era") < low, f"< {low:.2f}")
        .when(F.col("era") < high, f"{low:.2f} – {high:.2f}")
        .otherwise(f"> {high:.2f}")
    )


def era_leader_bars(
    career_pitching: DataFrame, n: int = 20, cuts: tuple[float, float] = ERA_THRESHOLDS
) -> DataFrame:
    """Return the ``n`` lowest ERAs, with the best last. A null ERA sorts as the lowest."""
    leaders = top_n(career_pitching, ERA_ORDER, n)
    bars = top_n_with_rank(leaders, ["era desc", "playerid"], n, "row_no")
    return bars.select(
        "row_no", "playerid", "player_name", "era", era_band(cuts).alias("band")
    )


def hof_points(hof_batters: DataFrame, label_from: int = 500) -> DataFrame:
    """Return home runs vs. batting average for Hall of Fame inductees with at least one home run.

    Players with at least ``label_from`` home runs are labelled with the last word of their name.
    """
    label = F.when(F.col("career_hr") >= label_from, last_word("player_name")).alias(
        "label"
    )
    points = hof_batters.filter(
        F.col("batting_avg").isNotNull() & (F.col("career_hr") > 0)
    )
    return points.select(
        "player_name", "career_hr", "batting_avg", "career_hits", label
    )


def get_top_franchises(
    wins_by_decade: DataFrame, since: int = 1950, n: int = 5
) -> DataFrame:
    """Return the top ``n`` franchises by wins from decade ``since``, with their latest name."""
    totals = (
        wins_by_decade.filter(
            (F.col("decade") >= since) & F.col("franchid").isNotNull()
        )
        .groupBy("franchid")
        .agg(
            sum_or_zero("total_wins").alias("total_wins"),
            latest_value("team_name", by="decade").alias("label"),
        )
    )
    return top_n_with_rank(totals, ["total_wins desc", "franchid"], n)


def franchise_trends(
    wins_by_decade: DataFrame, since: int = 1950, n: int = 5
) -> DataFrame:
    """Return the top franchises' win percentage for each decade in which they played."""
    leaders = get_top_franchises(wins_by_decade, since, n)
    return (
        wins_by_decade.filter(F.col("decade") >= since)
        .join(F.broadcast(leaders), "franchid")
        .select("franchid", "label", "decade", "win_pct")
    )
