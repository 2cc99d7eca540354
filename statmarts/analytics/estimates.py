"""Approximate distinct counts and percentiles computed from fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.functions.numbers import decade
from statmarts.functions.predicates import all_not_null
from statmarts.operators.joins import union_by_name
from statmarts.schemas import PLAYER_SEASON_KEY

# 2^15 registers: at most 32 KB per year, for a standard error of 0.6%.
SKETCH_PRECISION = 15

PERCENTILES = (10, 25, 50, 75, 90, 99)

# Limits a percentile's rank error to 1/2000 of the group size.
PERCENTILE_ACCURACY = 2_000


def build_yearly_player_sketches(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Return each year's row count and a HyperLogLog ``sketch`` of player IDs that can be persisted."""
    return (
        union_by_name(
            batting.select(*PLAYER_SEASON_KEY), pitching.select(*PLAYER_SEASON_KEY)
        )
        .filter(all_not_null(PLAYER_SEASON_KEY))
        .groupBy("yearid")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("playerid"), SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct players per year, per decade and overall by merging yearly sketches.

    A year may have multiple sketches, so sketches from a new batch can simply be appended.
    """
    grain = F.lit(["year", "decade", "all"])[F.bit_count(F.grouping_id())]
    return (
        sketches.withColumn("decade", decade())
        .rollup("decade", "yearid")
        .agg(
            grain.alias("grain"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players_estimate"),
        )
        .withColumn("period_start", F.coalesce("yearid", "decade"))
        .select("grain", "period_start", "row_count", "players_estimate")
    )


def estimate_salary_percentiles(
    salaries: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate salary percentiles per year and overall. The overall rows have a null ``yearid``."""
    estimates = F.percentile_approx(
        "salary", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    percentile_map = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<bigint>"), "estimates"
    )
    return (
        salaries.filter(all_not_null(["yearid", "salary"]))
        .rollup("yearid")
        .agg(F.count("*").alias("salary_rows"), estimates.alias("estimates"))
        .select("*", F.explode(percentile_map).alias("pct", "salary_estimate"))
        .select("yearid", "pct", "salary_rows", "salary_estimate")
    )
