"""The career pitching mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.functions.aggregates import sum_columns
from statmarts.functions.metrics import earned_run_average, innings
from statmarts.marts.careers import aggregate_career_totals
from statmarts.marts.players import join_player_names

# Start year, minimum outs (1000 innings) and sort order for the mart.
MODERN_PITCHING_START_YEAR = 1920
MIN_CAREER_OUTS = 3000
ERA_ORDER = ("era", "playerid")

# Maps each total used by the career pitching mart to the source column it sums.
PITCHING_TOTALS = {
    "wins": "w",
    "losses": "l",
    "games": "g",
    "saves": "sv",
    "ip_outs": "ipouts",
    "strikeouts": "so",
    "walks": "bb",
    "hr_allowed": "hr",
    "earned_runs": "er",
}


def career_pitching(
    pitching: DataFrame,
    people: DataFrame,
    since: int = MODERN_PITCHING_START_YEAR,
    min_outs: int = MIN_CAREER_OUTS,
) -> DataFrame:
    """Compute career totals and ERA for qualified pitchers, ignoring seasons before ``since``."""
    careers = aggregate_career_totals(
        pitching.filter(F.col("yearid") >= since), *sum_columns(**PITCHING_TOTALS)
    )
    return build_career_pitching(join_player_names(careers, people), min_outs)


def build_career_pitching(
    careers: DataFrame, min_outs: int = MIN_CAREER_OUTS
) -> DataFrame:
    """Build the career pitching mart from registered pitchers' names, career spans and totals."""
    return careers.filter(F.col("ip_outs") >= min_outs).select(
        "playerid",
        "player_name",
        "debut_year",
        "final_year",
        "seasons",
        "wins",
        "losses",
        "games",
        "saves",
        "ip_outs",
        innings().alias("innings_pitched"),
        "strikeouts",
        "walks",
        "hr_allowed",
        earned_run_average().alias("era"),
    )
