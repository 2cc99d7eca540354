"""Salary prediction from a player's prior performance."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmarts.analytics.seasons import aggregate_season_totals
from statmarts.functions.aggregates import sum_columns
from statmarts.models.fitting import (
    non_negative_count,
    clamp,
    fit_linear_predictor,
    smoothed_rate,
    centered_age,
)
from statmarts.operators.joins import union_by_name
from statmarts.runtime.scratch import materialize
from statmarts.schemas import PLAYER_SEASON_KEY

_BATTING_STATS = ("ab", "h", "hr", "bb")
_PITCHING_STATS = ("ipouts", "er", "so")
_RECENT_STATS = ("ab", "hr", "ipouts")

# Pay rises in steps with seniority, so each threshold (in seasons) gets an indicator feature.
_SENIORITY_THRESHOLDS = range(1, 9)


def predict_salaries(
    salaries: DataFrame,
    batting: DataFrame,
    pitching: DataFrame,
    people: DataFrame,
    test_start_year: int = 2012,
) -> DataFrame:
    """Return each player's yearly ``pay`` and ``predicted_pay``, by linear regression on log pay.

    Features use the year, the player's age and their earlier seasons, never their pay. The model
    is trained on the years before ``test_start_year``.
    """
    facts = union_by_name(
        salaries.select(*PLAYER_SEASON_KEY, "salary"),
        batting.select(*PLAYER_SEASON_KEY, *_BATTING_STATS, F.lit(1).alias("played")),
        pitching.select(*PLAYER_SEASON_KEY, *_PITCHING_STATS, F.lit(1).alias("played")),
    )
    player_window = Window.partitionBy("playerid").orderBy("yearid")
    history_window = player_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_year_window = player_window.rangeBetween(-1, -1)
    season_stats = aggregate_season_totals(
        facts, *sum_columns(*_BATTING_STATS, *_PITCHING_STATS, "played", pay="salary")
    ).select(
        *PLAYER_SEASON_KEY,
        "pay",
        F.count("played").over(history_window).alias("seasons"),
        *(
            F.sum(stat).over(history_window).alias(f"career_{stat}")
            for stat in (*_BATTING_STATS, *_PITCHING_STATS)
        ),
        *(
            F.sum(stat).over(prior_year_window).alias(f"last_{stat}")
            for stat in _RECENT_STATS
        ),
    )
    birth_years = people.select("playerid", "birthyear")
    paid_seasons = materialize(
        season_stats.filter(F.col("pay") > 0).join(birth_years, "playerid", "left"),
        "pay",
    )
    is_training = F.col("yearid") < test_start_year
    log_pay = fit_linear_predictor(
        LinearRegression(solver="normal", regParam=1e-4),
        paid_seasons.filter(is_training),
        _build_features(),
        label=F.log("pay"),
    )
    # Clamp the log prediction so the result is positive and finite for any year.
    prediction = F.lit(1.0) if log_pay is None else F.exp(clamp(log_pay, -100, 100))
    split = F.when(is_training, "train").otherwise("test").alias("split")
    return paid_seasons.select(
        *PLAYER_SEASON_KEY, split, "pay", prediction.alias("predicted_pay")
    )


def _build_features() -> dict[str, Column]:
    seasons = F.col("seasons")
    age = centered_age()
    features = {
        "year": F.col("yearid"),
        "age": age,
        "age_squared": age * age,
        "experience": F.log1p(seasons),
        **{
            f"seniority_{threshold}": seasons >= threshold
            for threshold in _SENIORITY_THRESHOLDS
        },
        "has_pitched": non_negative_count("career_ipouts") > 0,
        "hit_rate": smoothed_rate("career_h", "career_ab", 0.25),
        "hr_rate": smoothed_rate("career_hr", "career_ab", 0.02),
        "walk_rate": smoothed_rate("career_bb", "career_ab", 0.09),
        "earned_run_rate": smoothed_rate("career_er", "career_ipouts", 0.15),
        "strikeout_rate": smoothed_rate("career_so", "career_ipouts", 0.2),
        "recent_power": F.log1p(non_negative_count("last_hr")),
    }
    for stat in ("ab", "ipouts"):
        season_avg = non_negative_count(F.try_divide(f"career_{stat}", seasons))
        features[f"usual_{stat}"] = F.log1p(season_avg)
        features[f"usual_hundreds_{stat}"] = F.log1p(season_avg / 100)
        features[f"recent_hundreds_{stat}"] = F.log1p(
            non_negative_count(f"last_{stat}") / 100
        )
    return features
