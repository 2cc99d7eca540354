"""Entry points that read from a source, then fit and apply each model with default settings."""

from pyspark.sql import DataFrame, SparkSession

from statmarts.marts.batting import career_batting
from statmarts.models.induction import predict_induction
from statmarts.models.pay import predict_salaries
from statmarts.models.power import compute_adjusted_power
from statmarts.models.projection import project_home_runs
from statmarts.models.styles import cluster_batters, find_similar_careers
from statmarts.models.wins import expected_wins
from statmarts.sources import read_table, read_tables


def hof_induction_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict each qualified hitter's probability of Hall of Fame induction."""
    tables = ("batting", "pitching", "people", "awardsplayers", "halloffame")
    return predict_induction(*read_tables(spark, source, *tables))


def salary_model(spark: SparkSession, source: str) -> DataFrame:
    """Return each player's actual salary and the salary predicted from prior performance."""
    return predict_salaries(
        *read_tables(spark, source, "salaries", "batting", "pitching", "people")
    )


def home_run_projection(spark: SparkSession, source: str) -> DataFrame:
    """Project next-season home runs for each qualified player season."""
    return project_home_runs(*read_tables(spark, source, "batting", "people"))


def batter_archetypes(spark: SparkSession, source: str) -> DataFrame:
    """Cluster qualified hitters into five playing styles."""
    return cluster_batters(*read_tables(spark, source, "batting", "people"))


def similar_batters(spark: SparkSession, source: str) -> DataFrame:
    """Return the five most similar careers for each qualified hitter."""
    return find_similar_careers(
        career_batting(*read_tables(spark, source, "batting", "people"))
    )


def league_adjusted_power(spark: SparkSession, source: str) -> DataFrame:
    """Return each hitter's home-run power, adjusted for league and season."""
    return compute_adjusted_power(read_table(spark, source, "batting"))


def expected_wins_fit(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each team season's wins from runs scored and allowed."""
    return expected_wins(read_table(spark, source, "teams"))
