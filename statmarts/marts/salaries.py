"""Salary marts: yearly statistics and top single-season salaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmarts.functions.numbers import to_millions
from statmarts.marts.players import join_player_names
from statmarts.operators.ranking import top_n, top_n_with_rank

SALARY_ORDER = ("salary desc", "playerid", "yearid", "teamid")


def salary_by_year(salaries: DataFrame, **more: Column) -> DataFrame:
    """Compute the player count and average, minimum and maximum salary per year.

    Additional aggregates can be passed in ``more``. The average is over rows, so a player paid by
    two teams counts once in the player count but twice in the average.
    """
    yearly_stats = salaries.groupBy("yearid").agg(
        F.count_distinct("playerid").alias("players"),
        F.avg("salary").alias("mean"),
        F.min("salary").alias("lowest"),
        F.max("salary").alias("highest"),
        *(aggregate.alias(name) for name, aggregate in more.items()),
    )
    return format_salary_stats(yearly_stats, *more)


def format_salary_stats(yearly_stats: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert ``players`` and unrounded ``mean``, ``lowest`` and ``highest`` to the mart schema."""
    return yearly_stats.select(
        "yearid",
        F.col("players").alias("players_with_salary"),
        F.round("mean").alias("avg_salary"),
        F.round("lowest").alias("min_salary"),
        F.round("highest").alias("max_salary"),
        to_millions("mean").alias("avg_salary_millions"),
        *extra_columns,
    )


def top_salaries(salaries: DataFrame, people: DataFrame, n: int = 25) -> DataFrame:
    """Return the ``n`` highest single-season salaries of registered players, ranked.

    These rows all belong to the top ``n`` players by maximum salary. Finding and broadcasting those
    players first avoids shuffling the salary rows.
    """
    max_salaries = salaries.groupBy("playerid").agg(F.max("salary").alias("best"))
    top_earners = top_n(
        join_player_names(max_salaries, people), ("best desc", "playerid"), n
    )
    return top_n_with_rank(
        salaries.join(F.broadcast(top_earners), "playerid"), SALARY_ORDER, n
    ).select(
        "rank",
        "player_name",
        F.col("teamid").alias("team"),
        F.col("yearid").alias("year"),
        "salary",
        to_millions("salary").alias("salary_millions"),
    )
