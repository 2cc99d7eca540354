"""Compact the small files that repeated loads leave in a year-partitioned table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.errors import InputError
from statmarts.functions.numbers import integer_divide
from statmarts.functions.predicates import is_in_null_safe
from statmarts.operators.joins import repartition_for_fan_out
from statmarts.storage.warehouse import Warehouse, Years

ROWS_PER_FILE = 1_000_000

# Large partitions are split across tasks that each write about this many files. Only a task's last
# file can be undersized.
_FILES_PER_TASK = 4


def compact(
    warehouse: Warehouse, name: str, rows_per_file: int = ROWS_PER_FILE
) -> Years:
    """Rewrite the partitions that need compaction and return their years. The data is unchanged.

    A partition whose rows would fill n files is skipped if it has at least n and fewer than 2n.
    New files are published atomically, so an interrupted compaction has no effect. Replaced files
    are removed from the catalog, then deleted if the same run wrote them or marked as superseded
    otherwise.
    """
    if not warehouse.table(name).by_year:
        raise InputError(f"{name} is not stored by year")
    table_df = warehouse.read_with_files(name)
    target_file_count = integer_divide(
        F.col("row_count") + rows_per_file - 1, F.lit(rows_per_file)
    )
    partitions_to_compact = summarize_files_by_year(table_df).filter(
        ~F.col("data_files").between(target_file_count, 2 * target_file_count - 1)
    )
    tasks_per_year = dict(
        partitions_to_compact.select(
            "yearid", F.ceil(target_file_count / _FILES_PER_TASK)
        ).collect()
    )
    if tasks_per_year:
        task_count_exprs = [
            F.when(F.col("yearid").eqNullSafe(year), n)
            for year, n in tasks_per_year.items()
            if n > 1
        ]
        salt = F.pmod(
            F.xxhash64("_file", "_row"), F.coalesce(*task_count_exprs, F.lit(1))
        )
        salted_df = table_df.filter(
            is_in_null_safe("yearid", tasks_per_year)
        ).withColumn("_task", salt)
        repartitioned_df = repartition_for_fan_out(
            salted_df.drop("_file", "_row"), "yearid", "_task"
        ).drop("_task")
        warehouse.replace_years(name, tasks_per_year, repartitioned_df, rows_per_file)
        warehouse.publish()
        warehouse.release()
    return list(tasks_per_year)


def summarize_files_by_year(df: DataFrame, **totals: str) -> DataFrame:
    """Compute ``row_count``, named sums and ``data_files`` per year. Requires a ``_file`` column."""
    file_aggs = [F.sum(column).alias(total) for total, column in totals.items()]
    file_stats = df.groupBy("yearid", "_file").agg(
        F.count("*").alias("row_count"), *file_aggs
    )
    year_aggs = [F.sum(total).alias(total) for total in ("row_count", *totals)]
    return file_stats.groupBy("yearid").agg(
        *year_aggs, F.count("*").alias("data_files")
    )
