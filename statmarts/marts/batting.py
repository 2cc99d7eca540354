"""Batting marts: careers, home-run leaders and Hall of Fame hitters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.functions.aggregates import sum_columns
from statmarts.functions.metrics import batting_average, slash_line
from statmarts.marts.careers import aggregate_career_totals
from statmarts.marts.players import inductees, inductions, join_player_names
from statmarts.operators.joins import prefilter_by_key
from statmarts.operators.ranking import top_n_with_rank

# Start year and minimum at-bats for the career mart.
MODERN_BATTING_START_YEAR = 1950
CAREER_MIN_AT_BATS = 1000

# Minimum at-bats for the all-time marts, and the leaderboard's size and sort order.
LEADERBOARD_MIN_AT_BATS = 500
LEADERBOARD_SIZE = 50
LEADERBOARD_ORDER = ("career_hr desc", "playerid")

# Maps each total in the career batting mart to the source column it sums.
BATTING_TOTALS = {
    "games": "g",
    "at_bats": "ab",
    "hits": "h",
    "home_runs": "hr",
    "rbi": "rbi",
    "walks": "bb",
    "strikeouts": "so",
    "doubles": "h2b",
    "triples": "h3b",
    "stolen_bases": "sb",
}
ALL_TIME_TOTALS = {"at_bats": "ab", "hits": "h", "career_hr": "hr", "career_rbi": "rbi"}

_CAREER_SPAN_COLUMNS = ("debut_year", "final_year", "seasons")


def aggregate_batting_careers(batting: DataFrame, people: DataFrame) -> DataFrame:
    """Compute the aggregate shared by all three batting marts, one row per registered player.

    Metrics from 1950 onward are prefixed with ``modern_``.
    """
    is_modern = F.col("yearid") >= MODERN_BATTING_START_YEAR
    modern_exprs = {
        f"modern_{total}": F.when(is_modern, F.col(c))
        for total, c in BATTING_TOTALS.items()
    }
    totals = sum_columns(**ALL_TIME_TOTALS, **modern_exprs)
    return join_player_names(
        aggregate_career_totals(
            batting, *totals, modern_from=MODERN_BATTING_START_YEAR
        ),
        people,
    )


def modern_careers(careers: DataFrame) -> DataFrame:
    """Build the career batting mart from the output of :func:`aggregate_batting_careers`."""
    modern_columns = [
        F.col(f"modern_{name}").alias(name)
        for name in (*_CAREER_SPAN_COLUMNS, *BATTING_TOTALS)
    ]
    return filter_qualified_careers(
        careers.select("playerid", "player_name", *modern_columns)
    )


def career_batting(
    batting: DataFrame,
    people: DataFrame,
    since: int = MODERN_BATTING_START_YEAR,
    min_at_bats: int = CAREER_MIN_AT_BATS,
) -> DataFrame:
    """Compute qualified hitters' totals, rates and debut year, ignoring seasons before ``since``."""
    careers = aggregate_career_totals(
        batting.filter(F.col("yearid") >= since), *sum_columns(**BATTING_TOTALS)
    )
    return filter_qualified_careers(join_player_names(careers, people), min_at_bats)


def filter_qualified_careers(
    careers: DataFrame, min_at_bats: int = CAREER_MIN_AT_BATS, keep: Sequence[str] = ()
) -> DataFrame:
    """Filter registered players' careers by ``min_at_bats`` and return the mart's columns."""
    return (
        careers.filter(F.col("at_bats") >= min_at_bats)
        .select(
            "playerid", "player_name", *_CAREER_SPAN_COLUMNS, *BATTING_TOTALS, *keep
        )
        .withColumns(slash_line())
    )


def hr_leaders(
    batting: DataFrame,
    people: DataFrame,
    min_at_bats: int = LEADERBOARD_MIN_AT_BATS,
    n: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top ``n`` qualified hitters, ranked by all-time home runs."""
    careers = aggregate_career_totals(
        batting, *sum_columns(at_bats="ab", hits="h", career_hr="hr")
    )
    return build_leaderboard(join_player_names(careers, people), min_at_bats, n).drop(
        "playerid"
    )


def build_leaderboard(
    careers: DataFrame,
    min_at_bats: int = LEADERBOARD_MIN_AT_BATS,
    n: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Build the home-run leaderboard from player names and totals, breaking ties by lowest ID."""
    leaders = top_n_with_rank(
        careers.filter(F.col("at_bats") >= min_at_bats), LEADERBOARD_ORDER, n
    )
    batting_avg = batting_average().alias("batting_avg")
    return leaders.select(
        "rank", "playerid", "player_name", "career_hr", batting_avg, "seasons"
    )


def hof_batters(
    halloffame: DataFrame,
    people: DataFrame,
    batting: DataFrame,
    category: str = "Player",
    min_at_bats: int = LEADERBOARD_MIN_AT_BATS,
) -> DataFrame:
    """Compute career batting for Hall of Fame inductees, with their first induction year.

    A career is counted once per induction row, so a player listed as inducted twice has doubled
    totals, including for the at-bat threshold. Totals are multiplied by the induction count instead
    of fanning out rows, which keeps the join one-to-one.
    """
    cohort = inductions(halloffame, category)
    careers = aggregate_career_totals(
        prefilter_by_key(batting, cohort, "playerid"), *sum_columns(**ALL_TIME_TOTALS)
    )
    careers_with_names = join_player_names(
        careers, prefilter_by_key(people, cohort, "playerid")
    )
    return inducted_careers(careers_with_names, halloffame, category, min_at_bats)


def inducted_careers(
    careers: DataFrame,
    halloffame: DataFrame,
    category: str = "Player",
    min_at_bats: int = LEADERBOARD_MIN_AT_BATS,
) -> DataFrame:
    """Build the Hall of Fame mart from player names and all-time totals."""
    induction_count = F.col("inductions")
    return (
        careers.join(inductees(halloffame, category), "playerid")
        .filter(F.col("at_bats") * induction_count >= min_at_bats)
        .select(
            "player_name",
            "inducted_year",
            F.lit(category).alias("category"),
            (F.col("career_hr") * induction_count).alias("career_hr"),
            (F.col("hits") * induction_count).alias("career_hits"),
            (F.col("career_rbi") * induction_count).alias("career_rbi"),
            batting_average().alias("batting_avg"),
            "seasons",
        )
    )
