"""The mart of franchise win-loss records by decade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.functions.aggregates import latest_value, sum_columns
from statmarts.functions.metrics import win_percentage
from statmarts.functions.numbers import decade


def team_wins_by_decade(teams: DataFrame, since: int = 1900) -> DataFrame:
    """Aggregate wins, losses and titles per franchise and decade, with the decade's latest name."""
    return (
        teams.filter(F.col("yearid") >= since)
        .groupBy(decade().alias("decade"), "franchid")
        .agg(
            latest_value("name", by="yearid").alias("team_name"),
            *sum_columns(total_wins="w", total_losses="l"),
            F.count("*").alias("seasons_played"),
            F.count_if(F.col("wswin") == "Y").alias("world_series_wins"),
        )
        .select(
            "decade",
            "team_name",
            "franchid",
            "total_wins",
            "total_losses",
            "seasons_played",
            win_percentage("total_wins", "total_losses").alias("win_pct"),
            "world_series_wins",
        )
    )
