"""Expected wins from runs scored and allowed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.functions.numbers import decade


def expected_wins(teams: DataFrame) -> DataFrame:
    """Return each team season's Pythagorean expectation, with an ``exponent`` fitted per decade.

    The exponent is the least-squares slope, through the origin, of the log win ratio on the log
    run ratio. It is null in a decade where every team scored exactly as many runs as it allowed.
    """
    wins, losses, runs_scored, runs_allowed = map(F.col, ("w", "l", "r", "ra"))
    seasons = teams.filter(
        (wins > 0) & (losses > 0) & (runs_scored > 0) & (runs_allowed > 0)
    ).withColumn("decade", decade())
    log_run_ratio = F.log(runs_scored / runs_allowed)
    log_win_ratio = F.log(wins / losses)
    exponents = seasons.groupBy("decade").agg(
        F.try_divide(
            F.sum(log_run_ratio * log_win_ratio), F.sum(log_run_ratio * log_run_ratio)
        ).alias("exponent")
    )
    expected = (wins + losses) / (1 + F.pow(runs_allowed / runs_scored, "exponent"))
    return seasons.join(
        F.broadcast(exponents), "decade"
    ).select(  # Safe to broadcast: one row per decade.
        "teamid",
        "yearid",
        "decade",
        "w",
        "l",
        "exponent",
        expected.alias("expected_wins"),
    )
