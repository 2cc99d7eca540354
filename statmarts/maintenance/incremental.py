"""Update the career batting mart incrementally instead of rebuilding it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmarts.errors import InputError
from statmarts.functions.aggregates import sum_columns
from statmarts.marts.batting import (
    BATTING_TOTALS,
    CAREER_MIN_AT_BATS,
    MODERN_BATTING_START_YEAR,
    filter_qualified_careers,
)
from statmarts.marts.careers import career_span_columns
from statmarts.marts.players import names
from statmarts.operators.joins import union_by_name
from statmarts.runtime.scratch import Scratch
from statmarts.storage.batches import BatchTable

_SCHEMA = (
    "playerid string, player_name string, is_registered boolean, years array<bigint>, "
    + ", ".join(f"{total} bigint" for total in [*BATTING_TOTALS, "last_load"])
)


class IncrementalCareerBatting:
    """Running totals for all players, filtered on read to those who are qualified and registered.

    Each player's years are stored as a set, so late-arriving rows do not double-count a season.
    """

    def __init__(
        self, spark: SparkSession, folder: str, since: int = MODERN_BATTING_START_YEAR
    ):
        self._careers = BatchTable(spark, folder, _SCHEMA, key=["playerid"])
        self._since = since

    def apply_load(self, load_id: int, batting: DataFrame, people: DataFrame) -> None:
        """Upsert totals for the players in a load. Loads that were already applied are skipped."""
        applied_ids = self._careers.batch_ids()
        if load_id in applied_ids:
            return
        if applied_ids and load_id < applied_ids[-1]:
            raise InputError(
                f"load {load_id} comes after load {applied_ids[-1]}; give it a higher number"
            )
        load_totals = (
            batting.filter(F.col("yearid") >= self._since)
            .filter(F.col("playerid").isNotNull())
            .groupBy("playerid")
            .agg(F.collect_set("yearid").alias("years"), *sum_columns(**BATTING_TOTALS))
        )
        registered_players = names(people).withColumn("is_registered", F.lit(True))
        with Scratch(batting.sparkSession, "load") as scratch:
            careers = load_totals
            if applied_ids:
                # Materialize so Spark can broadcast a small load and avoid shuffling the large tables.
                load_totals = scratch.save(load_totals)
                registered_players = registered_players.join(
                    load_totals, "playerid", "left_semi"
                )
                careers = _merge_partial_totals(
                    union_by_name(self._careers.read(keys=load_totals), load_totals)
                )
            upserts = careers.join(registered_players, "playerid", "left")
            self._careers.upsert(
                load_id, upserts.withColumn("last_load", F.lit(load_id).cast("long"))
            )

    def read(self, min_at_bats: int = CAREER_MIN_AT_BATS) -> DataFrame:
        """Read the current mart, including the ``last_load`` that updated each player."""
        careers = (
            self._careers.read()
            .filter("is_registered")
            .withColumns(career_span_columns("years"))
        )
        return filter_qualified_careers(careers, min_at_bats, keep=["last_load"])


def _merge_partial_totals(partial_totals: DataFrame) -> DataFrame:
    years = F.array_distinct(F.flatten(F.collect_list("years"))).alias("years")
    return partial_totals.groupBy("playerid").agg(years, *sum_columns(*BATTING_TOTALS))
