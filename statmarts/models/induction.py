"""Predict a hitter's probability of Hall of Fame induction."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmarts.functions.aggregates import sum_columns
from statmarts.marts.batting import LEADERBOARD_MIN_AT_BATS
from statmarts.marts.players import registered, add_inducted_flag
from statmarts.models.fitting import (
    non_negative_count,
    fit_linear_predictor,
    smoothed_rate,
)
from statmarts.operators.joins import union_by_name
from statmarts.runtime.scratch import materialize

_BATTING_STATS = ("g", "ab", "r", "h", "hr", "rbi", "bb", "sb")
_PITCHING_STATS = ("ipouts", "w", "sv")


def predict_induction(
    batting: DataFrame,
    pitching: DataFrame,
    people: DataFrame,
    awardsplayers: DataFrame,
    halloffame: DataFrame,
    test_start_year: int = 1990,
    recent_start_year: int = 2010,
    min_at_bats: int = LEADERBOARD_MIN_AT_BATS,
) -> DataFrame:
    """Predict each qualified hitter's induction ``probability`` with logistic regression.

    The model is trained on careers that ended before ``test_start_year``. Remaining careers that
    ended before ``recent_start_year`` form the test set; later ones are too recent to have been
    voted on.
    """
    facts = union_by_name(
        batting.select("playerid", "yearid", *_BATTING_STATS),
        pitching.select("playerid", *_PITCHING_STATS),
        awardsplayers.select("playerid", F.lit(1).alias("awards")),
    )
    final_year = F.col("final_year")
    careers = (
        facts.groupBy("playerid")
        .agg(
            F.max("yearid").alias("final_year"),
            *sum_columns(*_BATTING_STATS, *_PITCHING_STATS, "awards")
        )
        .filter((F.col("ab") >= min_at_bats) & final_year.isNotNull())
    )
    hitters = materialize(
        add_inducted_flag(registered(careers, people), halloffame), "careers"
    )
    log_odds = fit_linear_predictor(
        LogisticRegression(regParam=1e-3, tol=1e-4),
        hitters.filter(final_year < test_start_year),
        _build_features(),
        label=F.col("inducted"),
    )
    probability = F.lit(0.0) if log_odds is None else 1 / (1 + F.exp(-log_odds))
    split = F.when(final_year < test_start_year, "train").when(
        final_year < recent_start_year, "test"
    )
    return hitters.select(
        "playerid",
        "final_year",
        split.otherwise("recent").alias("split"),
        "inducted",
        probability.alias("probability"),
    )


def _build_features() -> dict[str, Column]:
    """Build the feature expressions, log-transforming totals to limit the influence of outliers."""
    return {
        **{
            total: F.log1p(non_negative_count(total))
            for total in (*_BATTING_STATS, *_PITCHING_STATS, "awards")
        },
        "hit_rate": smoothed_rate("h", "ab", 0.25),
        "hr_rate": smoothed_rate("hr", "ab", 0.02),
    }
