"""Scratch tables in the cluster's shared checkpoint folder.

Materializing a table truncates lineage, survives executor loss, and gives the optimizer accurate
size statistics, so that the table is broadcast only when it really is small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from statmarts.runtime import files

_SCOPE: ContextVar[str | None] = ContextVar("scope", default=None)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path below ``spark.checkpoint.dir``."""
    return files.safe_join(
        _SCOPE.get() or _get_scratch_root(spark), files.unique(f"statmarts-{purpose}")
    )


@contextmanager
def released_afterwards(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch tables created in the block on exit. Consume results inside the block."""
    folder = new_scratch_path(spark, "scope")
    token = _SCOPE.set(folder)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        files.remove_owned_folder(spark, folder)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a scratch table that outlives the call, so returned DataFrames can depend on it."""
    return files.write_parquet(df, new_scratch_path(df.sparkSession, purpose))


class Scratch:
    """Context manager for a temporary folder of intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._cached: list[DataFrame] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for df in self._cached:
            df.unpersist()
        files.remove_owned_folder(self._spark, self._folder)

    def save(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame and read it back. The result is valid until the context exits."""
        return files.write_parquet(
            df, files.safe_join(self._folder, files.unique("step"))
        )

    def save_counting(
        self, df: DataFrame, *conditions: Column
    ) -> tuple[DataFrame, list[int]]:
        """Save a DataFrame and count the rows matching each condition in the same pass."""
        observation = Observation()
        counts = {
            f"count_{i}": F.count_if(condition)
            for i, condition in enumerate(conditions)
        }
        saved_df = self.save(
            df.observe(observation, *(c.alias(name) for name, c in counts.items()))
        )
        return saved_df, [observation.get[name] for name in counts]

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist a DataFrame, preserving its partitioning. Lost blocks are recomputed."""
        self._cached.append(df.persist())
        return df


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="statmarts-")
