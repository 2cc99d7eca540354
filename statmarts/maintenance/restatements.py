"""Deduplicate repeated and restated batting rows, keeping the latest record per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.functions.predicates import all_not_null
from statmarts.operators.joins import (
    split_by_bloom_filter,
    repartition_by_size,
    union_by_name,
)
from statmarts.runtime.scratch import materialize
from statmarts.schemas import STINT_KEY, quoted
from statmarts.storage.warehouse import CLEANED, QUARANTINE, Warehouse

CURRENT_BATTING_TABLE = "current_batting"
KEYLESS_BATTING_TABLE = "keyless_batting"

# Deduplication keeps the row with the highest values in these columns, compared in order.
PRECEDENCE_COLUMNS = ["edition", "ab", "h", "hr"]


def get_latest_records(batting: DataFrame) -> DataFrame:
    """Return the full latest record for each complete key, with its count of ``versions``.

    Ties on :data:`PRECEDENCE_COLUMNS` are broken by the remaining columns, so the result is
    deterministic regardless of input order.

    Comparing full rows requires a sort. To limit its cost, candidate duplicates are found first by
    counting key hashes, and all other rows pass through unchanged.
    """
    columns = [column for column in batting.columns if column != "versions"]
    tiebreak_columns = [
        quoted(column)
        for column in columns
        if column not in STINT_KEY + PRECEDENCE_COLUMNS
    ]
    valid_df = batting.filter(all_not_null(STINT_KEY))
    key_hash = F.xxhash64(*STINT_KEY)
    hashes = repartition_by_size(
        valid_df.select(key_hash.alias("hash")), batting.count(), "hash"
    )
    duplicate_hashes = materialize(
        hashes.groupBy("hash").count().filter(F.col("count") > 1), "repeats"
    )
    candidate_duplicates, unique_df = split_by_bloom_filter(
        valid_df, duplicate_hashes, key_hash
    )
    deduplicated_df = (
        candidate_duplicates.groupBy(*STINT_KEY)
        .agg(
            F.max(F.struct(*PRECEDENCE_COLUMNS, *tiebreak_columns)).alias("line"),
            F.count("*").alias("versions"),
        )
        .select(*STINT_KEY, "line.*", "versions")
    )
    latest_df = union_by_name(
        deduplicated_df, unique_df.withColumn("versions", F.lit(1).cast("long"))
    )
    return latest_df.select(*map(quoted, columns), "versions")


def clean_batting(batting: DataFrame, warehouse: Warehouse) -> None:
    """Write the deduplicated batting table and quarantine rows with a null key column."""
    warehouse.write(CURRENT_BATTING_TABLE, get_latest_records(batting), CLEANED)
    warehouse.write(
        KEYLESS_BATTING_TABLE, batting.filter(~all_not_null(STINT_KEY)), QUARANTINE
    )
    warehouse.publish()
