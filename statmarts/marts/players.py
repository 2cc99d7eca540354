"""Player dimension lookups: names, registration and Hall of Fame status.

Fact tables are aggregated to a few rows per player before joining ``people``, so that the
placeholder ID for unidentified players cannot skew the join, however many rows it has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.functions.text import full_name


def names(people: DataFrame) -> DataFrame:
    """Select ``playerid`` and ``player_name``, which is null if the first or last name is null."""
    return people.select("playerid", full_name().alias("player_name"))


def join_player_names(df: DataFrame, people: DataFrame) -> DataFrame:
    """Add ``player_name``, dropping rows with no match in ``people``."""
    return df.join(names(people), "playerid")


def registered(df: DataFrame, people: DataFrame) -> DataFrame:
    """Keep only rows whose ``playerid`` exists in ``people``."""
    return df.join(people, "playerid", "left_semi")


def inductions(halloffame: DataFrame, category: str = "Player") -> DataFrame:
    """Return the ballots that resulted in an induction in the given category."""
    return halloffame.filter(
        (F.col("inducted") == "Y") & (F.col("category") == category)
    )


def inductees(halloffame: DataFrame, category: str = "Player") -> DataFrame:
    """Return one row per inductee, with the first ``inducted_year`` and ``inductions`` count."""
    return (
        inductions(halloffame, category)
        .groupBy("playerid")
        .agg(F.min("yearid").alias("inducted_year"), F.count("*").alias("inductions"))
    )


def add_inducted_flag(df: DataFrame, halloffame: DataFrame) -> DataFrame:
    """Add an ``inducted`` flag that is true for Hall of Fame inductees in the Player category."""
    flags = inductees(halloffame).select("playerid", F.lit(True).alias("inducted"))
    return df.join(flags, "playerid", "left").fillna(False, "inducted")
