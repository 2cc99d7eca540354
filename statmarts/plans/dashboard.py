"""The dashboard job: write the dataset for each panel from a published warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmarts.marts.definitions import (
    CAREER_BATTING,
    CAREER_PITCHING,
    HOF_BATTERS,
    HR_LEADERS,
    SALARY_BY_YEAR,
    TEAM_WINS_BY_DECADE,
)
from statmarts.operators.joins import union_by_name
from statmarts.reports import headlines, panels
from statmarts.runtime import files
from statmarts.runtime.session import run_concurrently
from statmarts.storage.warehouse import Warehouse

_CARD_MARTS = (CAREER_BATTING, HR_LEADERS, SALARY_BY_YEAR, HOF_BATTERS, CAREER_PITCHING)

# Maps each dataset name to its transform function and that function's input warehouse tables.
DATASETS = {
    "panel_salary_growth": (panels.salary_growth, [SALARY_BY_YEAR.name]),
    "panel_hr_leaders": (panels.hr_leader_bars, [HR_LEADERS.name]),
    "panel_era_leaders": (panels.era_leader_bars, [CAREER_PITCHING.name]),
    "panel_hof_scatter": (panels.hof_points, [HOF_BATTERS.name]),
    "panel_franchise_wins": (panels.franchise_trends, [TEAM_WINS_BY_DECADE.name]),
    "panel_stat_cards": (headlines.stat_cards, [mart.name for mart in _CARD_MARTS]),
    "dataset_coverage": (headlines.coverage, ["batting", "pitching"]),
}

# The columns that each chart uses as label, x and y.
CHART_AXES = {
    "panel_salary_growth": ("event", "yearid", "avg_salary_millions"),
    "panel_hr_leaders": ("player_name", "career_hr", "row_no"),
    "panel_era_leaders": ("player_name", "era", "row_no"),
    "panel_hof_scatter": ("label", "career_hr", "batting_avg"),
    "panel_franchise_wins": ("label", "decade", "win_pct"),
}


def refresh_dashboard(warehouse: Warehouse, output_dir: str) -> None:
    """Write each dataset as a Parquet folder in ``output_dir``, overwriting any previous version.

    The warehouse is not modified. If a required table is missing, nothing is written.
    """
    warehouse.require(
        sorted({table for _, tables in DATASETS.values() for table in tables})
    )

    def write_dataset(name: str) -> None:
        transform, tables = DATASETS[name]
        folder = files.resolve_output_folder(warehouse.spark, output_dir, name)
        transform(*map(warehouse.read, tables)).write.parquet(folder, mode="overwrite")

    run_concurrently(warehouse.spark, write_dataset, DATASETS)


def read_chart_points(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the chart datasets into a common schema for plotting: ``panel``, ``label``, ``x``, ``y``."""

    def read_panel(panel: str) -> DataFrame:
        label, x, y = map(F.col, CHART_AXES[panel])
        df = spark.read.parquet(files.safe_join(output_dir, panel))
        return df.select(F.lit(panel), label, x.cast("double"), y.cast("double"))

    chart_dfs = run_concurrently(spark, read_panel, CHART_AXES)
    return union_by_name(
        *(chart_df.toDF("panel", "label", "x", "y") for chart_df in chart_dfs)
    )
