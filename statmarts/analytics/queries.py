"""Catalog queries that read the source tables and run each analysis with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from statmarts.analytics import (
    careers,
    estimates,
    franchises,
    honours,
    pay,
    pitchers,
    seasons,
)
from statmarts.runtime.scratch import materialize
from statmarts.sources import read_table, read_tables


def player_season_batting(spark: SparkSession, source: str) -> DataFrame:
    """Return batting stats per player and season."""
    return seasons.build_player_seasons(read_table(spark, source, "batting"))


def season_leaders(spark: SparkSession, source: str) -> DataFrame:
    """Return the top three players in each of four batting stats per league season."""
    return seasons.rank_league_leaders(*read_tables(spark, source, "batting", "people"))


def batting_trends_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up batting stats by league season, year, decade and overall."""
    return seasons.compute_batting_trends(read_table(spark, source, "batting"))


def batting_aging_curve(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean year-over-year change in batting rates by age."""
    return seasons.compute_aging_curve(*read_tables(spark, source, "batting", "people"))


def debut_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return player retention by debut cohort and years since debut."""
    return seasons.compute_cohort_retention(
        *read_tables(spark, source, "batting", "pitching")
    )


def player_career_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per person summarizing batting, pitching, salary and honours."""
    tables = (
        "people",
        "batting",
        "pitching",
        "salaries",
        "awardsplayers",
        "halloffame",
    )
    return careers.build_career_profiles(*read_tables(spark, source, *tables))


def career_hr_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank all qualified hitters by career home runs."""
    return careers.rank_by_home_runs(*read_tables(spark, source, "batting", "people"))


def hr_record_progression(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten career home run leaders as of each season."""
    return careers.compute_home_run_leaders_by_year(
        *read_tables(spark, source, "batting", "people")
    )


def career_milestones(spark: SparkSession, source: str) -> DataFrame:
    """Return the seasons in which players reached career milestones."""
    return careers.find_milestone_seasons(
        *read_tables(spark, source, "batting", "pitching", "people")
    )


def career_peak_years(spark: SparkSession, source: str) -> DataFrame:
    """Return each qualified hitter's five-year window with the most home runs."""
    return careers.find_peak_years(*read_tables(spark, source, "batting", "people"))


def career_scatter_grid(spark: SparkSession, source: str) -> DataFrame:
    """Bin qualified hitters into a 2D grid by career home runs and batting average."""
    return careers.build_scatter_grid(
        *read_tables(spark, source, "batting", "people", "halloffame")
    )


def league_adjusted_era(spark: SparkSession, source: str) -> DataFrame:
    """Return each qualified pitcher's league-adjusted ERA index."""
    return pitchers.adjusted_era(*read_tables(spark, source, "pitching", "people"))


def starter_strikeout_walk_ratio(spark: SparkSession, source: str) -> DataFrame:
    """Return the strikeout-to-walk ratio for qualified starting pitchers."""
    return pitchers.compute_starter_strikeout_walk_ratio(
        *read_tables(spark, source, "pitching", "people")
    )


def salary_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Return exact salary percentiles and the Gini coefficient per year."""
    return pay.compute_salary_distribution(read_table(spark, source, "salaries"))


def salary_changes(spark: SparkSession, source: str) -> DataFrame:
    """Compare each player's yearly pay with their previous recorded pay."""
    return pay.compute_salary_changes(read_table(spark, source, "salaries"))


def team_payroll_wins(spark: SparkSession, source: str) -> DataFrame:
    """Return each team season's payroll and cost per win."""
    return pay.compute_payroll_efficiency(
        *read_tables(spark, source, "salaries", "teams")
    )


def franchise_name_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each franchise's team names and the year ranges in which they were used."""
    return franchises.build_name_history(read_table(spark, source, "teams"))


def franchise_title_droughts(spark: SparkSession, source: str) -> DataFrame:
    """Return each franchise's title count and its longest and current title droughts."""
    return franchises.compute_title_droughts(read_table(spark, source, "teams"))


def franchise_player_moves(spark: SparkSession, source: str) -> DataFrame:
    """Count player moves between franchises."""
    return franchises.player_moves(*read_tables(spark, source, "batting", "teams"))


def roster_continuity(spark: SparkSession, source: str) -> DataFrame:
    """Return each team season's returning player count and their share of at-bats."""
    return franchises.returning_players(read_table(spark, source, "batting"))


def league_competitive_balance(spark: SparkSession, source: str) -> DataFrame:
    """Return the Noll-Scully competitive balance ratio for each league season."""
    return franchises.compute_competitive_balance(read_table(spark, source, "teams"))


def hof_ballot_history(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each Hall of Fame candidate's ballot history."""
    return honours.summarize_ballot_history(
        *read_tables(spark, source, "halloffame", "batting", "pitching")
    )


def hof_overlooked_batters(spark: SparkSession, source: str) -> DataFrame:
    """Return non-inducted hitters who outperform the Hall of Fame mean for their retirement decade."""
    tables = read_tables(spark, source, "batting", "people", "halloffame")
    return honours.find_overlooked_batters(*tables)


def award_winner_seasons(spark: SparkSession, source: str) -> DataFrame:
    """Join each award to the winner's latest batting season as of the award year."""
    return honours.match_awards_to_seasons(
        *read_tables(spark, source, "awardsplayers", "batting")
    )


def approx_player_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct players per year, per decade and overall from materialized yearly sketches."""
    sketches = estimates.build_yearly_player_sketches(
        *read_tables(spark, source, "batting", "pitching")
    )
    return estimates.estimate_distinct_players(materialize(sketches, "player-sketches"))


def approx_salary_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate salary percentiles per year and overall."""
    return estimates.estimate_salary_percentiles(read_table(spark, source, "salaries"))
