"""Hitter similarity: playing-style clusters and nearest-neighbour career matches."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.analytics.careers import get_qualified_hitters
from statmarts.functions.aggregates import sum_columns
from statmarts.functions.predicates import all_not_null
from statmarts.marts.batting import LEADERBOARD_MIN_AT_BATS
from statmarts.operators.neighbours import find_nearest_neighbours
from statmarts.runtime.scratch import materialize

# Maps each per-at-bat rate feature to the batting column used as its numerator.
STYLE_RATES = {
    "hit_rate": "h",
    "hr_rate": "hr",
    "walk_rate": "bb",
    "strikeout_rate": "so",
    "steal_rate": "sb",
}
SLASH_LINE = ("batting_avg", "obp", "slg")

# Retry with a new seed if within-cluster variance exceeds this fraction of total variance.
_MAX_COST_RATIO = 0.45
_SEEDS = range(1, 6)


def cluster_batters(
    batting: DataFrame,
    people: DataFrame,
    k: int = 5,
    min_at_bats: int = LEADERBOARD_MIN_AT_BATS,
) -> DataFrame:
    """Return qualified hitters' career rates and ``archetype``, by k-means on standardised rates."""
    count_cols = list(STYLE_RATES.values())
    rates = [
        (F.col(count_col) / F.col("at_bats")).alias(rate)
        for rate, count_col in STYLE_RATES.items()
    ]
    careers = get_qualified_hitters(
        batting, people, min_at_bats, *sum_columns(*count_cols)
    )
    hitters = materialize(
        careers.filter(all_not_null(count_cols)).select("playerid", *rates), "rates"
    )

    stddevs = hitters.agg(
        *(F.stddev_pop(rate).alias(rate) for rate in STYLE_RATES)
    ).first()
    # Distances are translation-invariant, so the rates are scaled but need no centring.
    scaled_rates = [
        F.col(rate) / stddevs[rate] for rate in STYLE_RATES if stddevs[rate]
    ]
    if not scaled_rates:
        return hitters.withColumn("archetype", F.lit(0).cast("long"))
    points = hitters.withColumn("features", array_to_vector(F.array(*scaled_rates)))
    model = _fit_best_kmeans(
        points, k, total_scatter=hitters.count() * len(scaled_rates)
    )
    archetype = F.col("prediction").cast("long").alias("archetype")
    return model.transform(points).select("playerid", *STYLE_RATES, archetype)


def find_similar_careers(career_batting: DataFrame, k: int = 5) -> DataFrame:
    """Return the exact ``k`` nearest neighbours by slash line for each hitter in the career mart."""
    # The mart's rates have three decimals, so scaling by 1000 gives exact integers.
    scaled_rates = [
        F.round(F.col(rate) * 1000).cast("long").alias(rate) for rate in SLASH_LINE
    ]
    points = career_batting.filter(all_not_null(SLASH_LINE)).select(
        "playerid", *scaled_rates
    )
    return find_nearest_neighbours(points, "playerid", SLASH_LINE, k).select(
        "playerid",
        "rank",
        F.col("neighbour").alias("similar_playerid"),
        (F.sqrt("squared_distance") / 1000).alias("distance"),
    )


def _fit_best_kmeans(points: DataFrame, k: int, total_scatter: float) -> KMeansModel:
    """Fit k-means, retrying with new seeds because outliers can cause a poor local optimum."""
    models = []
    for seed in _SEEDS:
        models.append(KMeans(k=k, seed=seed, maxIter=50, tol=0.01).fit(points))
        if models[-1].summary.trainingCost <= _MAX_COST_RATIO * total_scatter:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
