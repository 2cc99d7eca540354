"""Career marts maintained incrementally from the batting and pitching feeds.

Each micro-batch's totals are materialized before the join with ``people``. This gives Spark their
size, so for a small batch it can scan ``people`` without shuffling it.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statmarts.functions.aggregates import sum_columns
from statmarts.marts.batting import (
    LEADERBOARD_MIN_AT_BATS,
    LEADERBOARD_SIZE,
    LEADERBOARD_ORDER,
    build_leaderboard,
)
from statmarts.marts.careers import career_span_columns
from statmarts.marts.pitching import (
    MODERN_PITCHING_START_YEAR,
    PITCHING_TOTALS,
    build_career_pitching,
)
from statmarts.marts.players import join_player_names
from statmarts.operators.joins import union_by_name
from statmarts.operators.ranking import top_n
from statmarts.runtime.scratch import Scratch
from statmarts.storage.batches import BatchTable
from statmarts.streaming.base import StreamJob

_HITTER_TOTALS = {"at_bats": "ab", "hits": "h", "career_hr": "hr"}


class LiveCareerPitching(StreamJob):
    """Upserts the pitcher totals changed by each batch. The mart shows only qualified pitchers."""

    feeds = ("pitching",)
    lookups = ("people",)

    @cached_property
    def _careers(self) -> BatchTable:
        schema = f"player_name string, {_build_career_schema(PITCHING_TOTALS)}"
        return self._table("careers", schema, key=["playerid"])

    def start(self, pitching: DataFrame, people: DataFrame) -> StreamingQuery:
        self._people = people
        modern_era_df = pitching.filter(F.col("yearid") >= MODERN_PITCHING_START_YEAR)
        return self._start(
            _aggregate_running_totals(modern_era_df, PITCHING_TOTALS), "update"
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        with Scratch(self._spark, "pitchers") as scratch:
            self._careers.upsert(
                batch_id, join_player_names(scratch.save(batch), self._people)
            )

    def read(self) -> DataFrame:
        return build_career_pitching(
            self._careers.read().withColumns(career_span_columns("years"))
        )


class LiveHrLeaders(StreamJob):
    """Overwrites the stored home-run leaderboard after every batch.

    Normally only the previous leaders and the players in the batch need to be ranked. All careers
    are scanned only when a negative count lowers a leader's home runs or disqualifies them.
    """

    feeds = ("batting",)
    lookups = ("people",)

    @cached_property
    def _careers(self) -> BatchTable:
        return self._table(
            "careers", _build_career_schema(_HITTER_TOTALS), key=["playerid"]
        )

    @cached_property
    def _leaders(self) -> BatchTable:
        return self._table(
            "leaders", f"player_name string, {_build_career_schema(_HITTER_TOTALS)}"
        )

    def start(self, batting: DataFrame, people: DataFrame) -> StreamingQuery:
        self._people = people
        return self._start(_aggregate_running_totals(batting, _HITTER_TOTALS), "update")

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        candidates_df = updates_df = self._careers.upsert(batch_id, batch)
        if not self._leaders.is_empty(before=batch_id):
            leaders_df = self._leaders.read(before=batch_id).drop("player_name")
            if _any_leader_regressed(leaders_df, updates_df):
                candidates_df = self._careers.read()
            else:
                updated_leaders_df = updates_df.join(
                    leaders_df, "playerid", "left_semi"
                )
                unchanged_leaders_df = leaders_df.join(
                    F.broadcast(updated_leaders_df), "playerid", "left_anti"
                )
                candidates_df = union_by_name(updates_df, unchanged_leaders_df)
        qualified_df = join_player_names(
            candidates_df.filter(F.col("at_bats") >= LEADERBOARD_MIN_AT_BATS),
            self._people,
        )
        self._leaders.replace(
            batch_id, top_n(qualified_df, LEADERBOARD_ORDER, LEADERBOARD_SIZE)
        )

    def read(self) -> DataFrame:
        return build_leaderboard(
            self._leaders.read().withColumns(career_span_columns("years"))
        )


def _aggregate_running_totals(df: DataFrame, totals: Mapping[str, str]) -> DataFrame:
    """Aggregate running totals. State is one row per player, regardless of input size."""
    years = F.collect_set("yearid").alias("years")
    valid_df = df.filter(F.col("playerid").isNotNull())
    return valid_df.groupBy("playerid").agg(years, *sum_columns(**totals))


def _build_career_schema(totals: Mapping[str, str]) -> str:
    totals_ddl = ", ".join(f"{total} bigint" for total in totals)
    return f"playerid string, years array<bigint>, {totals_ddl}"


def _any_leader_regressed(leaders_df: DataFrame, updates_df: DataFrame) -> bool:
    previous_df = leaders_df.select("playerid", F.array("career_hr").alias("before"))
    # Wrapping in an array makes null compare lower than any number, matching the leaderboard order.
    has_regressed = (F.array("career_hr") < F.col("before")) | (
        F.col("at_bats") < LEADERBOARD_MIN_AT_BATS
    )
    return not updates_df.join(previous_df, "playerid").filter(has_regressed).isEmpty()
