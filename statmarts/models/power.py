"""Home-run power adjusted for league-season effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmarts.functions.aggregates import sum_columns
from statmarts.functions.predicates import all_not_null
from statmarts.operators.relay import MAX_EDGES_PER_KEY, BipartiteGraph
from statmarts.runtime.scratch import Scratch, materialize
from statmarts.schemas import LEAGUE_SEASON_KEY

# Pseudocount added to both actual and expected home runs, which shrinks small samples towards 1.
PRIOR_HOME_RUNS = 5


def compute_adjusted_power(
    batting: DataFrame, passes: int = 10, max_together: int = MAX_EDGES_PER_KEY
) -> DataFrame:
    """Return each hitter's ``power`` (1 is average) and ``adjusted_hr`` in neutral conditions.

    Home runs per at-bat are modelled as the overall rate times the hitter's power times the league
    season's factor. Each iteration fits power with the factors fixed, then refits the factors.
    """
    group_key = ["playerid", *LEAGUE_SEASON_KEY]
    valid_rows = batting.filter(
        all_not_null(group_key) & (F.col("ab") > 0) & (F.col("hr") >= 0)
    )
    with Scratch(batting.sparkSession, "power") as scratch:
        totals = scratch.save(
            valid_rows.groupBy(*group_key).agg(*sum_columns("ab", "hr"))
        )
        (overall_rate,) = totals.agg(F.sum("hr") / F.sum("ab")).first()

        def smoothed_ratio(home_runs: Column, weighted_at_bats: Column) -> Column:
            expected = weighted_at_bats * (overall_rate or 0.0)
            return (home_runs + PRIOR_HOME_RUNS) / (expected + PRIOR_HOME_RUNS)

        ab, hr = F.col("ab"), F.col("hr")
        power = smoothed_ratio(F.col("home_runs"), F.col("chances")).alias("power")
        factor = smoothed_ratio(F.sum(hr), F.sum(ab * power)).alias("factor")

        graph = BipartiteGraph(
            totals, "playerid", LEAGUE_SEASON_KEY, scratch, max_together
        )
        factors, current_factor = None, F.lit(1.0)
        for _ in range(passes):
            edges = graph.echo(factors, home_runs=hr, chances=ab * current_factor)
            new_factors = edges.groupBy(*LEAGUE_SEASON_KEY).agg(
                factor, F.max(current_factor).alias("previous")
            )
            factors, current_factor = scratch.save(new_factors), F.col("factor")

        # The final power estimates were fitted against the previous iteration's factors.
        weighted_at_bats = ab * F.col("previous")
        players = graph.gather(
            factors,
            at_bats=ab,
            home_runs=hr,
            chances=weighted_at_bats,
            adjusted_hr=hr / F.col("factor"),
        )
        result = players.select(
            "playerid", "at_bats", "home_runs", power, "adjusted_hr"
        )
        return materialize(result, "power")
