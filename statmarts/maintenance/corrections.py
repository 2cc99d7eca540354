"""Merge the corrections feed into the staged batting table."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmarts.functions.aggregates import sum_columns
from statmarts.functions.predicates import all_not_null
from statmarts.operators.joins import split_by_keys, union_by_name
from statmarts.runtime.scratch import Scratch, materialize
from statmarts.schemas import STINT_KEY, get_column_types, quoted
from statmarts.storage.warehouse import QUARANTINE, REMOVED, Warehouse

UPSERT, DELETE = "upsert", "delete"
INVALID_CORRECTIONS_TABLE = "invalid_corrections"

# Non-key batting columns set by an upsert.
BATTING_VALUE_COLUMNS = [
    column
    for column in get_column_types("batting_corrections")
    if column in get_column_types("batting") and column not in STINT_KEY
]


def rejection_reason() -> Column:
    """Return the reason a correction fails validation, or null if it is valid."""
    return (
        F.when(~all_not_null(STINT_KEY), "incomplete_key")
        .when(F.col("issued_at").isNull(), "no_issue_time")
        .when(F.col("op").isNull() | ~F.col("op").isin(UPSERT, DELETE), "unknown_op")
    )


def latest_correction_agg() -> Column:
    """Aggregate to the most recently issued correction, breaking ties by highest ``change_id``."""
    return F.max(
        F.struct("issued_at", "change_id", "received_at", "op", *BATTING_VALUE_COLUMNS)
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction for each key."""
    valid_df = corrections.filter(rejection_reason().isNull())
    latest_df = valid_df.groupBy(*STINT_KEY).agg(
        latest_correction_agg().alias("winner")
    )
    return latest_df.select(*STINT_KEY, "winner.*")


def mark_corrected(batting: DataFrame, winners: DataFrame) -> DataFrame:
    """Flag for removal every batting row whose key has a correction in ``winners``."""
    corrected_keys = winners.select(*STINT_KEY, F.lit(True).alias(REMOVED))
    flagged_df = batting.join(corrected_keys, STINT_KEY, "left").fillna(False, REMOVED)
    return flagged_df.select(*map(quoted, batting.columns), REMOVED)


def corrected_lines(winners: DataFrame, removed_df: DataFrame) -> DataFrame:
    """Build a row for each upsert in ``winners``, with the ``removed_df`` schema plus ``origin``.

    ``origin`` is ``updated`` or ``inserted`` relative to the table before any merge, and null for
    original source rows. Corrected rows do not belong to a source edition, so ``edition`` is null.
    """
    if "origin" not in removed_df.columns:
        removed_df = removed_df.withColumn("origin", F.lit(None).cast("string"))
    preexisting_df = removed_df.filter(~F.col("origin").eqNullSafe("inserted"))
    updated_keys = preexisting_df.select(
        *STINT_KEY, F.lit("updated").alias("origin")
    ).distinct()
    upserts = winners.filter(F.col("op") == UPSERT).select(
        *STINT_KEY, *BATTING_VALUE_COLUMNS
    )
    corrected_df = upserts.join(updated_keys, STINT_KEY, "left").fillna(
        "inserted", "origin"
    )
    return corrected_df.to(removed_df.schema)


def career_effects(batting: DataFrame, corrections: DataFrame) -> DataFrame:
    """Dry-run the merge and return the change in each player's row count and career totals.

    Null counts are treated as 0. Players with no net change are omitted.
    """
    latest_corrections = materialize(get_latest_corrections(corrections), "winners")
    changes = union_by_name(
        latest_corrections.filter(F.col("op") == UPSERT).withColumn("sign", F.lit(1)),
        batting.join(latest_corrections, STINT_KEY, "left_semi").withColumn(
            "sign", F.lit(-1)
        ),
    )
    delta_exprs = {
        f"{c}_change": F.col("sign") * F.zeroifnull(c) for c in ("ab", "h", "hr")
    }
    deltas = changes.groupBy("playerid").agg(
        *sum_columns(lines_change="sign", **delta_exprs)
    )
    return deltas.filter(F.greatest(*map(F.abs, deltas.columns[1:])) > 0)


def merge_corrections(warehouse: Warehouse, corrections: DataFrame) -> None:
    """Merge the feed into the warehouse's ``batting`` table and quarantine invalid corrections.

    Only rows that pass a prefilter on the corrected keys are joined; the rest are copied. If the
    table is partitioned by year, only the affected partitions are read.
    Pass the full feed history, because the table does not store issue timestamps. Both tables are
    published atomically, so an interrupted merge has no effect and is safe to retry.
    """
    invalid_df = corrections.withColumn("reason", rejection_reason()).dropna(
        subset="reason"
    )
    with Scratch(warehouse.spark, "corrections") as scratch:
        latest_corrections = scratch.save(get_latest_corrections(corrections))
        years = {
            row.yearid
            for row in latest_corrections.select("yearid").distinct().collect()
        }
        mark_fn = partial(mark_corrected, winners=latest_corrections)
        split_fn = partial(split_by_keys, wanted=latest_corrections, key=STINT_KEY)
        removed_df = warehouse.take_out("batting", years, mark_fn, split_fn)
        warehouse.append("batting", corrected_lines(latest_corrections, removed_df))
    warehouse.write(INVALID_CORRECTIONS_TABLE, invalid_df.distinct(), QUARANTINE)
    warehouse.publish()
