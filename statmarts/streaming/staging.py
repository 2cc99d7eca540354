"""Streaming ingestion of batting rows into a staging table."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statmarts.functions.aggregates import sum_columns
from statmarts.schemas import SCHEMAS
from statmarts.storage.batches import BatchTable
from statmarts.streaming.base import StreamJob, deduplicate_rows


class BattingStager(StreamJob):
    """Appends incoming batting rows to a staging table, dropping exact duplicates."""

    feeds = ("batting",)

    @cached_property
    def _lines(self) -> BatchTable:
        return self._table("batting", SCHEMAS["batting"])

    def start(self, batting: DataFrame) -> StreamingQuery:
        return self._start(deduplicate_rows(batting), "append")

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._lines.append(batch_id, batch.sortWithinPartitions("yearid"))

    def read(self) -> DataFrame:
        return self._lines.read()


def summarize_ingestion_by_year(batting: DataFrame) -> DataFrame:
    """Return yearly counts of staged and late (later-edition) rows, plus two control totals."""
    return batting.groupBy("yearid").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("edition") > F.col("yearid")).alias("late_rows"),
        *sum_columns(at_bats="ab", home_runs="hr"),
    )
