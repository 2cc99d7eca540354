"""Streaming jobs that consume the batting corrections feed."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statmarts.functions.numbers import floor_to_multiple, integer_divide
from statmarts.maintenance.corrections import (
    DELETE,
    BATTING_VALUE_COLUMNS,
    UPSERT,
    rejection_reason,
    latest_correction_agg,
)
from statmarts.schemas import STINT_KEY, SCHEMAS
from statmarts.storage.batches import BatchTable
from statmarts.streaming.base import StreamJob, deduplicate_by_key

_MICROS_PER_DAY = 24 * 60 * 60 * 10**6
_CORRECTION_SCHEMA = SCHEMAS["batting_corrections"]


class LiveCorrectedLines(StreamJob):
    """Maintains the latest state of each corrected batting line and quarantines invalid changes.

    A delete stays in the state as a tombstone with its issue time, so an older upsert that arrives
    late cannot restore the row.
    """

    feeds = ("batting_corrections",)

    @cached_property
    def _lines(self) -> BatchTable:
        return self._table(
            "lines", f"{_CORRECTION_SCHEMA}, corrections bigint", key=STINT_KEY
        )

    @cached_property
    def _quarantine(self) -> BatchTable:
        return self._table("quarantine", f"{_CORRECTION_SCHEMA}, reason string")

    def start(self, corrections: DataFrame) -> StreamingQuery:
        # Put each invalid correction in its own group, so one query can populate both tables.
        invalid_change_id = F.when(F.col("reason").isNotNull(), F.col("change_id"))
        latest_df = (
            deduplicate_by_key(corrections, "change_id")
            .withColumn("reason", rejection_reason())
            .groupBy(*STINT_KEY, "reason", invalid_change_id.alias("alone"))
            .agg(
                latest_correction_agg().alias("winner"),
                F.count("*").alias("corrections"),
            )
            .select(*STINT_KEY, "reason", "winner.*", "corrections")
        )
        return self._start(latest_df, "update")

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            self._lines.upsert(batch_id, batch.filter(F.col("reason").isNull()))
            self._quarantine.append(batch_id, batch.filter(F.col("reason").isNotNull()))
        finally:
            batch.unpersist()

    def read(self) -> DataFrame:
        """Return the latest ``change_id``, resulting values and correction count for each key."""
        is_deleted = F.col("op") == DELETE
        values = [
            F.when(~is_deleted, F.col(column)).alias(column)
            for column in BATTING_VALUE_COLUMNS
        ]
        return self._lines.read().select(
            *STINT_KEY,
            "change_id",
            is_deleted.alias("is_deleted"),
            *values,
            "corrections",
        )

    def read_quarantine(self) -> DataFrame:
        """Return the deduplicated invalid corrections with their rejection ``reason``."""
        return self._quarantine.read()


class LiveCorrectionActivity(StreamJob):
    """Counts corrections per UTC issue date, and how many took more than a day to arrive."""

    feeds = ("batting_corrections",)

    @cached_property
    def _days(self) -> BatchTable:
        counts_ddl = "corrections bigint, upserts bigint, deletes bigint, late_corrections bigint"
        return self._table("days", f"issue_day date, {counts_ddl}", key=["issue_day"])

    def start(self, corrections: DataFrame) -> StreamingQuery:
        # Use epoch microseconds so neither the date nor the delay depends on the session time zone.
        issued_us = F.unix_micros("issued_at")
        received_us = F.unix_micros("received_at")
        epoch_day = integer_divide(
            floor_to_multiple(issued_us, _MICROS_PER_DAY), F.lit(_MICROS_PER_DAY)
        )
        changes_df = corrections.filter(F.col("issued_at").isNotNull()).select(
            "change_id",
            "op",
            F.date_from_unix_date(epoch_day).alias("issue_day"),
            (received_us - issued_us > _MICROS_PER_DAY).alias("is_late"),
        )
        daily_counts_df = (
            deduplicate_by_key(changes_df, "change_id")
            .groupBy("issue_day")
            .agg(
                F.count("*").alias("corrections"),
                F.count_if(F.col("op") == UPSERT).alias("upserts"),
                F.count_if(F.col("op") == DELETE).alias("deletes"),
                F.count_if("is_late").alias("late_corrections"),
            )
        )
        return self._start(daily_counts_df, "update")

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._days.upsert(batch_id, batch)

    def read(self) -> DataFrame:
        return self._days.read()
