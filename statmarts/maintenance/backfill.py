"""Yearly salary mart, partitioned by year so that backfills overwrite only affected partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmarts.functions.predicates import is_in_null_safe
from statmarts.marts.definitions import SALARY_BY_YEAR
from statmarts.marts.salaries import salary_by_year
from statmarts.operators.joins import union_by_name
from statmarts.runtime import files

_SCHEMA = (
    "players_with_salary bigint, avg_salary double, min_salary double, max_salary double, "
    "avg_salary_millions double, late_rows bigint, yearid bigint"
)


class PartitionedSalaryMart:
    """The ``mart_salary_by_year`` table, stored under ``folder`` and partitioned by year."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.path = files.resolve_output_folder(spark, folder, SALARY_BY_YEAR.name)

    def build(self, salaries: DataFrame) -> None:
        """Build the mart from scratch, overwriting all partitions."""
        self._write(salaries.withColumn("late", F.lit(False)), replace="static")

    def backfill(self, existing_df: DataFrame, late_df: DataFrame) -> None:
        """Recompute the year partitions present in ``late_df`` from existing and late-arriving rows.

        The operation is idempotent, and other partitions are neither read nor written.
        """
        years = [row.yearid for row in late_df.select("yearid").distinct().collect()]
        combined_df = union_by_name(
            existing_df.filter(is_in_null_safe("yearid", years)),
            late_df.withColumn("late", F.lit(True)),
        )
        self._write(combined_df, replace="dynamic")

    def read(self) -> DataFrame:
        """Read the mart, including the ``late_rows`` count from each year's latest backfill."""
        mart_df = self._spark.read.schema(_SCHEMA).parquet(self.path)
        return mart_df.select("yearid", *mart_df.columns[:-1])

    def _write(self, salaries: DataFrame, replace: str) -> None:
        yearly_stats = salary_by_year(salaries, late_rows=F.count_if("late"))
        writer = yearly_stats.write.option("partitionOverwriteMode", replace)
        writer.parquet(self.path, mode="overwrite", partitionBy="yearid")
