"""Helpers for keying documents and adding result columns while preserving their other columns."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from statmarts.llm import arrays
from statmarts.runtime.scratch import Scratch, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate tables key documents by ID and text hash. Neither column is ever null.
KEY_COLUMNS = ("id", "digest")
NULL_ID_SENTINEL = 2**63 - 1

# When enabled, Spark deletes a query's shuffle files as soon as its output is written.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def key_expressions() -> dict[str, Column]:
    """Return the expression that computes each of :data:`KEY_COLUMNS` from a document row."""
    return {
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)),
        "digest": F.xxhash64("text"),
    }


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the key columns and ``text`` for every row."""
    key_cols = [expr.alias(name) for name, expr in key_expressions().items()]
    return docs.select(*key_cols, text_or_empty().alias("text"))


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of its ID as a string.

    Documents with a null ID are not in any fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join ``results`` to the documents by key. ``results`` must have at most one row per key."""
    temp_names = {name: unique_column_name(docs, name) for name in results.columns}
    keyed_df = docs.withColumns(
        {temp_names[name]: expr for name, expr in key_expressions().items()}
    )
    joined_df = keyed_df.join(
        results.toDF(*temp_names.values()),
        [temp_names[name] for name in KEY_COLUMNS],
        how,
    )
    result_cols = {
        name: F.col(temp_names[name])
        for name in results.columns
        if name not in KEY_COLUMNS
    }
    return joined_df.withColumns(result_cols).drop(*temp_names.values())


def with_arrow_columns(
    docs: DataFrame,
    func: Callable[..., Sequence[np.ndarray | pa.Array | list]],
    output_ddl: str,
    inputs: Sequence[Column] = (),
    chunk_size: int = arrays.CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``func`` to Arrow arrays of ``inputs``.

    ``inputs`` defaults to the text column. To bound memory usage, each call receives a chunk of
    whole rows whose first input totals about ``chunk_size`` bytes or elements.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in arrays.iter_chunk_slices(batch.field(0), chunk_size):
                results = func(*batch[chunk].flatten())
                typed_arrays = [
                    arrays.to_arrow_array(*pair)
                    for pair in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(typed_arrays, fields=fields)

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each filter on its result.
    result = compute_columns.asNondeterministic()(
        F.struct(*(inputs or [text_or_empty()]))
    )
    struct_col = unique_column_name(docs, "computed")
    output_cols = {name: F.col(struct_col)[name] for name in schema.names}
    return docs.withColumn(struct_col, result).withColumns(output_cols).drop(struct_col)


def broadcast_model(docs: DataFrame, model: object) -> Broadcast:
    """Broadcast a fixed-size model along with its class definition."""
    return docs.sparkSession.sparkContext.broadcast(_CloudpickleWrapper(model))


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Scratch]:
    """Yield a scratch directory for a multi-step job.

    Shuffle cleanup is enabled by default, so the job only needs disk space for its largest step.
    """
    with _temporary_conf_default(spark, _SHUFFLE_CLEANUP_CONF, "true"), Scratch(
        spark, purpose
    ) as scratch:
        yield scratch


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a single-step job using small Arrow batches and clean up its shuffle files."""
    spark = df.sparkSession
    with _temporary_conf_default(
        spark, _SHUFFLE_CLEANUP_CONF, "true"
    ), limit_arrow_batch_size(spark):
        return materialize(df, purpose)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches to 4 MB unless a limit is already set.

    Both the JVM and Python buffer multiple copies of each batch.
    """
    return _temporary_conf_default(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4000000"
    )


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: str
) -> Iterator[None]:
    already_set = setting in spark.conf.getAll
    if not already_set:
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        if not already_set:
            spark.conf.unset(setting)


class _CloudpickleWrapper:
    """Serializes a model with cloudpickle, as broadcasts would pickle its class only by reference."""

    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
