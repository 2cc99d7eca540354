"""Next-season home-run projections."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmarts.analytics.seasons import aggregate_season_totals
from statmarts.functions.aggregates import sum_columns
from statmarts.models.fitting import (
    non_negative_count,
    clamp,
    fit_linear_predictor,
    centered_age,
)
from statmarts.runtime.scratch import materialize
from statmarts.schemas import PLAYER_SEASON_KEY

# Rolling averages cover the current season and this many preceding calendar years.
LOOKBACK_YEARS = 3

# Plausible number of batting rows for a single hitter in one season.
TYPICAL_ROWS_PER_SEASON = 4


def project_home_runs(
    batting: DataFrame,
    people: DataFrame,
    first_year: int = 2009,
    min_at_bats: int = 100,
) -> DataFrame:
    """Return ``predicted_hr`` and actual ``next_hr`` per qualified season from ``first_year`` on.

    A linear regression on season totals, rolling averages and age predicts the change in home runs.
    It is trained only on outcomes up to ``first_year``, so every prediction is out of sample.
    """
    player_window = Window.partitionBy("playerid").orderBy("yearid")
    lookback_window = player_window.rangeBetween(-LOOKBACK_YEARS, 0)
    has_hr_count = F.col("home_runs").isNotNull()
    agg_exprs = *sum_columns("ab", home_runs="hr"), F.max("ab").alias("longest_line")
    seasons = aggregate_season_totals(batting, *agg_exprs).withColumns(
        {
            "next_hr": F.sum("home_runs").over(player_window.rangeBetween(1, 1)),
            "form_hr": F.avg("home_runs").over(lookback_window),
            "form_ab": F.avg(F.when(has_hr_count, F.col("ab"))).over(lookback_window),
        }
    )
    qualified = seasons.filter((F.col("ab") >= min_at_bats) & has_hr_count)
    birth_years = people.select("playerid", "birthyear")
    qualified = materialize(qualified.join(birth_years, "playerid", "left"), "regulars")
    # A season with very many rows indicates a shared id, such as the catch-all. It is down-weighted
    # and reverts to its own rolling average, with no ageing or regression to the league mean.
    individual_weight = (
        1
        - (1 - clamp(F.try_divide("longest_line", "ab"), 1e-9, 1))
        ** TYPICAL_ROWS_PER_SEASON
    )
    features = {
        name: feature * individual_weight
        for name, feature in _build_player_features().items()
    }
    hr_delta = fit_linear_predictor(
        LinearRegression(solver="normal", regParam=1e-9),
        qualified.filter((F.col("yearid") < first_year) & F.col("next_hr").isNotNull()),
        features | {"below_form": F.col("form_hr") - F.col("home_runs")},
        label=F.col("next_hr") - F.col("home_runs"),
        weight=individual_weight,
    )
    prediction = non_negative_count(
        F.col("home_runs") + (0.0 if hr_delta is None else hr_delta)
    )
    return qualified.filter(F.col("yearid") >= first_year).select(
        *PLAYER_SEASON_KEY, "home_runs", "next_hr", prediction.alias("predicted_hr")
    )


def _build_player_features() -> dict[str, Column]:
    rolling_avg_hr = F.col("form_hr")
    return {
        "home_runs": F.col("home_runs"),
        "at_bats": F.col("ab"),
        "form": rolling_avg_hr,
        "form_at_current_playing_time": non_negative_count(
            F.try_divide(rolling_avg_hr, "form_ab")
        )
        * F.col("ab"),
        "form_by_age": rolling_avg_hr * centered_age(),
    }
