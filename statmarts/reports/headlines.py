"""Dashboard header and stat cards. Each dataset has one row, even for an empty warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.functions.text import format_count, format_millions
from statmarts.marts.batting import CAREER_MIN_AT_BATS, LEADERBOARD_MIN_AT_BATS
from statmarts.marts.pitching import ERA_ORDER
from statmarts.marts.players import inductees
from statmarts.operators.joins import union_by_name
from statmarts.operators.ranking import top_n

_CARD_COLUMNS = (
    "qualified_batters",
    "hr_leader",
    "latest_avg_salary",
    "hof_batters",
    "era_leader",
    "salary_years",
)


def stat_cards(
    career_batting: DataFrame,
    hr_leaders: DataFrame,
    salary_by_year: DataFrame,
    hof_batters: DataFrame,
    career_pitching: DataFrame,
) -> DataFrame:
    """Return the six headline metrics as display strings, with null for unavailable values."""
    batting_cards = union_by_name(
        career_batting.agg(format_count(F.count("*")).alias("qualified_batters")),
        hof_batters.agg(format_count(F.count("*")).alias("hof_batters")),
        hr_leaders.filter(F.col("rank") == 1).select(
            F.col("player_name").alias("hr_leader")
        ),
    )
    return _combine_stat_cards(batting_cards, salary_by_year, career_pitching)


def stat_cards_from_careers(
    careers: DataFrame,
    halloffame: DataFrame,
    salary_by_year: DataFrame,
    career_pitching: DataFrame,
) -> DataFrame:
    """Compute :func:`stat_cards` in one pass over ``careers``, without the batting marts."""
    at_bats = F.col("at_bats")
    home_runs = F.col("career_hr")
    hr_sort_key = F.struct(home_runs.isNull(), -home_runs, "playerid", "player_name")
    card_exprs = {
        "qualified_batters": format_count(
            F.count_if(F.col("modern_at_bats") >= CAREER_MIN_AT_BATS)
        ),
        "hof_batters": format_count(
            F.count_if(at_bats * F.col("inductions") >= LEADERBOARD_MIN_AT_BATS)
        ),
        "hr_leader": F.min(F.when(at_bats >= LEADERBOARD_MIN_AT_BATS, hr_sort_key))[
            "player_name"
        ],
    }
    careers_with_inductions = careers.join(inductees(halloffame), "playerid", "left")
    batting_cards = careers_with_inductions.agg(
        *(expr.alias(name) for name, expr in card_exprs.items())
    )
    return _combine_stat_cards(batting_cards, salary_by_year, career_pitching)


def _combine_stat_cards(
    batting_cards: DataFrame, salary_by_year: DataFrame, career_pitching: DataFrame
) -> DataFrame:
    first_year = F.min("yearid").cast("string")
    last_year = F.max("yearid").cast("string")
    all_cards = union_by_name(
        batting_cards,
        top_n(career_pitching, ERA_ORDER, 1).select(
            F.col("player_name").alias("era_leader")
        ),
        salary_by_year.agg(
            format_millions(F.max_by("avg_salary_millions", "yearid")).alias(
                "latest_avg_salary"
            ),
            F.concat(first_year, F.lit(" – "), last_year).alias("salary_years"),
        ),
    )
    return all_cards.agg(*(F.max(column).alias(column) for column in _CARD_COLUMNS))


def coverage(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Return the year range of the data and the batting and pitching row counts."""
    combined_df = union_by_name(
        batting.select("yearid", F.lit(True).alias("is_batting")),
        pitching.select("yearid", F.lit(False).alias("is_batting")),
    )
    return combined_df.agg(
        F.min("yearid").alias("first_year"),
        F.max("yearid").alias("last_year"),
        F.count_if(F.col("is_batting")).alias("batting_rows"),
        F.count_if(~F.col("is_batting")).alias("pitching_rows"),
    )
