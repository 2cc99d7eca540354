"""One-off maintenance runs. Each job writes to a new scratch directory and returns its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from statmarts.maintenance.backfill import PartitionedSalaryMart
from statmarts.maintenance.compaction import compact, summarize_files_by_year
from statmarts.maintenance.corrections import career_effects, merge_corrections
from statmarts.maintenance.editions import diff_career_pitching, split_by_edition
from statmarts.maintenance.incremental import IncrementalCareerBatting
from statmarts.maintenance.restatements import (
    CURRENT_BATTING_TABLE,
    PRECEDENCE_COLUMNS,
    clean_batting,
)
from statmarts.plans.staging import stage
from statmarts.runtime.scratch import new_scratch_path
from statmarts.schemas import STINT_KEY
from statmarts.sources import open_source, read_table, read_tables
from statmarts.storage.warehouse import create_scratch_warehouse


def batting_latest_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest batting record for each player, year, team and stint."""
    warehouse = create_scratch_warehouse(spark)
    clean_batting(read_table(spark, source, "batting"), warehouse)
    return warehouse.read(CURRENT_BATTING_TABLE).select(
        *STINT_KEY, *PRECEDENCE_COLUMNS, "versions"
    )


def merge_batting_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Stage the batting table, merge the corrections feed into it and return the result."""
    warehouse = create_scratch_warehouse(spark, by_year=True)
    source_reader = open_source(spark, source)
    stage(source_reader, warehouse, ["batting"])
    merge_corrections(warehouse, source_reader.read("batting_corrections"))
    merged_df = warehouse.read("batting").fillna("kept", "origin")
    return merged_df.select(*STINT_KEY, "ab", "h", "hr", "origin")


def compact_staged_table(
    spark: SparkSession, source: str, editions: Sequence[int] = (2016, 2017, 2018)
) -> DataFrame:
    """Load batting by edition, compact it twice and return row and file statistics per year."""
    warehouse = create_scratch_warehouse(spark, by_year=True)
    loads = split_by_edition(read_table(spark, source, "batting"), editions)
    for load_group in (loads[:-1], loads[-1:]):
        for load_df in load_group:
            warehouse.append("batting", load_df)
            warehouse.publish()
        compact(warehouse, "batting")
    return summarize_files_by_year(
        warehouse.read_with_files("batting"), at_bats="ab", home_runs="hr"
    )


def correction_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compute how merging the corrections feed would change each player's career totals."""
    return career_effects(*read_tables(spark, source, "batting", "batting_corrections"))


def career_batting_incremental(
    spark: SparkSession, source: str, editions: Sequence[int] = (2016, 2017, 2018)
) -> DataFrame:
    """Build the career batting mart from one load per edition and a final load of later rows."""
    batting, people = read_tables(spark, source, "batting", "people")
    mart = IncrementalCareerBatting(spark, new_scratch_path(spark, "career-batting"))
    for load_id, load_df in enumerate(split_by_edition(batting, editions)):
        mart.apply_load(load_id, load_df, people)
    return mart.read().select(
        "playerid",
        "seasons",
        "at_bats",
        "hits",
        "home_runs",
        "batting_avg",
        "last_load",
    )


def salary_year_backfill(
    spark: SparkSession, source: str, edition: int = 2016
) -> DataFrame:
    """Build the yearly salary mart as of one edition, then backfill it with all later rows."""
    existing_df, late_df = split_by_edition(
        read_table(spark, source, "salaries"), [edition]
    )
    mart = PartitionedSalaryMart(spark, new_scratch_path(spark, "salary-years"))
    mart.build(existing_df)
    mart.backfill(existing_df, late_df)
    return mart.read().drop("avg_salary_millions")


def career_pitching_edition_diff(
    spark: SparkSession, source: str, edition: int = 2016
) -> DataFrame:
    """Return the changes to the career pitching mart since the given edition."""
    return diff_career_pitching(
        *read_tables(spark, source, "pitching", "people"), edition
    )
