"""Standalone entry points that run each data quality check directly against a source."""

from pyspark.sql import DataFrame, SparkSession

from statmarts.quality.audit import audit
from statmarts.quality.duplicates import resolve_canonical_ids, find_probable_duplicates
from statmarts.quality.funnel import build_career_funnels
from statmarts.quality.profile import profile_columns
from statmarts.quality.reconciliation import reconcile_records
from statmarts.schemas import CORE_TABLES
from statmarts.sources import read_table, read_tables
from statmarts.storage.warehouse import create_scratch_warehouse


def source_quality_audit(spark: SparkSession, source: str) -> DataFrame:
    """Quarantine invalid rows and return violation counts per table and rule."""
    tables = dict(zip(CORE_TABLES, read_tables(spark, source, *CORE_TABLES)))
    return audit(tables, create_scratch_warehouse(spark))


def source_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the non-null count, distinct count, mode and range of every core table column."""
    return profile_columns(
        dict(zip(CORE_TABLES, read_tables(spark, source, *CORE_TABLES)))
    )


def team_record_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each team's wins and losses against its pitchers' totals."""
    return reconcile_records(*read_tables(spark, source, "teams", "pitching"))


def duplicate_people(spark: SparkSession, source: str) -> DataFrame:
    """Return pairs of player IDs that probably refer to the same person."""
    return find_probable_duplicates(read_table(spark, source, "people"))


def canonical_player_ids(spark: SparkSession, source: str) -> DataFrame:
    """Map each probable duplicate player ID to its canonical ID."""
    return resolve_canonical_ids(read_table(spark, source, "people"))


def career_mart_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the source rows included in each career mart and those excluded, by reason."""
    return build_career_funnels(
        *read_tables(spark, source, "batting", "pitching", "people")
    )
