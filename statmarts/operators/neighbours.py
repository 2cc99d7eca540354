"""Exact k-nearest-neighbour search for low-dimensional points with integer coordinates."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.functions.numbers import floor_to_multiple
from statmarts.operators.joins import repartition_for_fan_out, union_by_name
from statmarts.operators.ranking import top_n_per_group
from statmarts.runtime.scratch import Scratch, materialize


def find_nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours: ``key``, ``rank``, ``neighbour``, ``squared_distance``.

    Ties go to the lower key. The search runs once per distinct location rather than per point, and
    only a location's lowest ``k + 1`` keys are candidates, as no result can use more. Duplicate
    coordinates therefore add no further search cost.
    """
    with Scratch(points.sparkSession, "neighbours") as scratch:
        points = scratch.save(points.select(key, *axes))
        candidates = scratch.save(top_n_per_group(points, axes, [key], k + 1))
        nearest = _search_expanding_radius(candidates, key, axes, k + 1, scratch)
        excluding_self = F.slice(
            F.filter("nearest", lambda x: x.neighbour != F.col(key)), 1, k
        )
        neighbours = points.join(nearest, list(axes)).select(
            key, F.posexplode(excluding_self)
        )
        rank = (F.col("pos") + 1).cast("long").alias("rank")
        return materialize(
            neighbours.select(key, rank, "col.neighbour", "col.squared_distance"),
            "near",
        )


def _search_expanding_radius(
    offered: DataFrame, key: str, axes: Sequence[str], wanted: int, scratch: Scratch
) -> DataFrame:
    """Find each location's ``wanted`` nearest points, expanding the radius where too few are found."""
    is_first_at_location = F.col("rank") == 1
    quartile_exprs = [F.percentile_approx(axis, [0.25, 0.75]) for axis in axes]
    num_candidates, num_locations, *quartiles = offered.agg(
        F.count("*"), F.count_if(is_first_at_location), *quartile_exprs
    ).first()
    # Estimate the initial radius assuming uniform density over the outlier-robust interquartile range.
    volume = (
        math.prod(max(bounds[1] - bounds[0], 1) for bounds in quartiles if bounds) / 2
    )
    radius = math.ceil((volume * wanted / max(num_candidates, 1)) ** (1 / len(axes)))
    is_complete = F.size("nearest") >= min(wanted, num_candidates)
    pending = offered.filter(is_first_at_location)
    completed = []
    while True:
        results, (num_pending,) = scratch.save_counting(
            _within(pending, offered, key, axes, radius, wanted), ~is_complete
        )
        completed.append(results.filter(is_complete))
        if not num_pending:
            return union_by_name(*completed)
        # The fewer locations remain, the more the radius can grow for the same total cost.
        radius = math.ceil(
            radius * max(2, (num_locations / num_pending) ** (1 / len(axes)))
        )
        pending = results.filter(~is_complete)


def _within(
    spots: DataFrame,
    offered: DataFrame,
    key: str,
    axes: Sequence[str],
    radius: int,
    wanted: int,
) -> DataFrame:
    """Return each location's ``nearest`` points within ``radius``, always including one of its own."""
    cell_size = 2 * radius
    cell_cols = [f"{axis}_cell" for axis in axes]
    probes = repartition_for_fan_out(spots.select(*axes), *axes)
    for axis, cell_col in zip(axes, cell_cols):
        # Grid cells are twice the radius wide, so the search range overlaps two along each axis.
        lower_cell = floor_to_multiple(F.col(axis) - radius, cell_size)
        probes = probes.withColumn(
            cell_col, F.explode(F.array(lower_cell, lower_cell + cell_size))
        )
    candidates = offered.select(
        F.col(key).alias("neighbour"),
        *(F.col(axis).alias(f"{axis}_other") for axis in axes),
        *(
            floor_to_multiple(axis, cell_size).alias(cell_col)
            for axis, cell_col in zip(axes, cell_cols)
        ),
    )
    deltas = [(F.col(axis) - F.col(f"{axis}_other")).cast("double") for axis in axes]
    within_radius = (
        probes.join(candidates, cell_cols)
        .withColumn("squared_distance", sum(delta * delta for delta in deltas))
        .filter(F.col("squared_distance") <= float(radius) ** 2)
    )
    order_cols = ["squared_distance", "neighbour"]
    return (
        top_n_per_group(within_radius, axes, order_cols, wanted)
        .groupBy(*axes)
        .agg(F.sort_array(F.collect_list(F.struct(*order_cols))).alias("nearest"))
    )
