"""The two summary tables produced at the end of a refresh."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.functions.text import format_millions

# Years included in the salary summary.
SUMMARY_YEARS = (1985, 1995, 2005, 2016)


def top_home_runs(hr_leaders: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` entries of the home-run leaderboard."""
    leaders = hr_leaders.filter(F.col("rank") <= n)
    return leaders.select("rank", "player_name", "career_hr").orderBy("rank")


def salaries_in_years(
    salary_by_year: DataFrame, years: Sequence[int] = SUMMARY_YEARS
) -> DataFrame:
    """Return the average salary and a display label for each of ``years`` that has salary data."""
    label = format_millions("avg_salary_millions").alias("salary_label")
    filtered_df = salary_by_year.filter(F.col("yearid").isin(*years))
    return filtered_df.select("yearid", "avg_salary_millions", label).orderBy("yearid")
