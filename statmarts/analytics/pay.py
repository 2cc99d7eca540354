"""Salary analytics: distribution, changes over time and payroll efficiency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmarts.analytics.seasons import aggregate_season_totals
from statmarts.functions.aggregates import sum_columns
from statmarts.functions.predicates import all_not_null
from statmarts.operators.joins import skew_join_aggregate, union_by_name
from statmarts.operators.quantiles import gini, percentile, compute_rank_ranges
from statmarts.schemas import LEAGUE_SEASON_KEY, TEAM_SEASON_KEY


def aggregate_yearly_pay(salaries: DataFrame) -> DataFrame:
    """Return each player's total ``pay`` per year, summed across teams."""
    return aggregate_season_totals(
        salaries.filter(F.col("salary").isNotNull()), *sum_columns(pay="salary")
    )


def compute_salary_distribution(salaries: DataFrame) -> DataFrame:
    """Compute the exact median, p90, p99 and Gini coefficient of each year's salaries."""
    valid_salaries = salaries.filter(
        F.col("yearid").isNotNull() & (F.col("salary") >= 0)
    )
    return (
        compute_rank_ranges(valid_salaries, ["yearid"], "salary")
        .groupBy("yearid")
        .agg(
            F.max("size").alias("salary_rows"),
            percentile("salary", 0.5).alias("median_salary"),
            percentile("salary", 0.9).alias("p90_salary"),
            percentile("salary", 0.99).alias("p99_salary"),
            gini("salary").alias("gini"),
        )
    )


def compute_salary_changes(salaries: DataFrame) -> DataFrame:
    """Compare each player's yearly pay with their previous recorded pay, regardless of gaps in years."""
    player_window = Window.partitionBy("playerid").orderBy("yearid")
    previous_max_pay = F.max("pay").over(
        player_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_pay = F.lag("pay").over(player_window)
    return aggregate_yearly_pay(salaries).withColumns(
        {
            "previous_year": F.lag("yearid").over(player_window),
            "previous_pay": previous_pay,
            "pay_ratio": F.try_divide("pay", previous_pay),
            "is_career_high": F.coalesce(F.col("pay") > previous_max_pay, F.lit(True)),
        }
    )


def compute_payroll_efficiency(salaries: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute each team season's payroll, cost per win and payroll relative to the league mean.

    Duplicate team seasons are merged using the maximum wins and league ID.
    """
    facts = union_by_name(
        salaries.select(*TEAM_SEASON_KEY, "salary"),
        teams.select(*TEAM_SEASON_KEY, "lgid", "w", F.lit(True).alias("is_team")),
    )
    team_payrolls = (
        facts.filter(all_not_null(TEAM_SEASON_KEY))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.max("lgid").alias("lgid"),
            F.sum("salary").alias("payroll"),
            F.max("w").alias("wins"),
            F.max("is_team").alias("is_team"),
        )
        .filter(F.col("is_team") & F.col("payroll").isNotNull())
    )
    league_means = team_payrolls.groupBy(*LEAGUE_SEASON_KEY).agg(
        F.avg("payroll").alias("league_mean")
    )
    return skew_join_aggregate(
        team_payrolls, league_means, LEAGUE_SEASON_KEY, "left"
    ).select(
        *TEAM_SEASON_KEY,
        "lgid",
        "payroll",
        "wins",
        F.try_divide("payroll", "wins").alias("cost_per_win"),
        F.try_divide("payroll", "league_mean").alias("payroll_index"),
    )
