"""Edges between players and the team seasons they played in."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.functions.predicates import all_not_null
from statmarts.schemas import TEAM_SEASON_KEY

MEMBERSHIP_KEY = ["playerid", *TEAM_SEASON_KEY]


def select_appearances(batting: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``playerid``, ``teamid``, ``yearid`` and ``extra_cols``, dropping rows with a null key."""
    return batting.select(*MEMBERSHIP_KEY, *extra_cols).filter(
        all_not_null(MEMBERSHIP_KEY)
    )


def build_memberships(batting: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate by player and team season, keeping the minimum of each of ``extra_cols``."""
    appearances = select_appearances(batting, *extra_cols)
    min_exprs = [F.min(column).alias(column) for column in extra_cols]
    return (
        appearances.groupBy(*MEMBERSHIP_KEY).agg(*min_exprs)
        if extra_cols
        else appearances.distinct()
    )
