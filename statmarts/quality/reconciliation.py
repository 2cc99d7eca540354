"""Reconciliation checks between tables that record the same facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.functions.aggregates import sum_columns
from statmarts.functions.predicates import all_not_null
from statmarts.operators.joins import union_by_name
from statmarts.schemas import TEAM_SEASON_KEY


def reconcile_records(teams: DataFrame, pitching: DataFrame) -> DataFrame:
    """Compare each team season's wins and losses with those credited to its pitchers.

    ``status`` is ``no_team`` or ``no_pitching`` if one side has no rows, ``match`` if both totals
    are non-null and equal, and otherwise ``mismatch``. Duplicate rows show up as mismatches.
    """

    def select_win_loss(df: DataFrame, side: str) -> DataFrame:
        columns = {
            f"{side}_wins": F.col("w"),
            f"{side}_losses": F.col("l"),
            side: F.lit(1),
        }
        return df.withColumns(columns).select(*TEAM_SEASON_KEY, *columns)

    totals_match = (F.sum("team_wins") == F.sum("pitcher_wins")) & (
        F.sum("team_losses") == F.sum("pitcher_losses")
    )
    status = (
        F.when(F.count("team") == 0, "no_team")
        .when(F.count("pitcher") == 0, "no_pitching")
        .when(totals_match, "match")
        .otherwise("mismatch")
    )
    totals = sum_columns("team_wins", "team_losses", "pitcher_wins", "pitcher_losses")
    return (
        union_by_name(
            select_win_loss(teams, "team"), select_win_loss(pitching, "pitcher")
        )
        .filter(all_not_null(TEAM_SEASON_KEY))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*totals, status.alias("status"))
    )
