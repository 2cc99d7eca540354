"""Jaccard similarity clustering using MinHash LSH, exact verification and connected components.

LSH buckets are never expanded into all pairs. Each member is first compared with the bucket's
pivot, which resolves nearly all buckets. Members of the remaining buckets go through an exact
prefix-filter join (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008)
that only pairs sets from different components.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmarts.llm import arrays
from statmarts.operators.components import connected_components
from statmarts.operators.joins import skew_join_aggregate
from statmarts.runtime.scratch import Scratch


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Sets collide if all ``rows`` MinHashes match in any of ``bands`` bands."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 64) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        if threshold == 1:
            return cls(1, max_hashes)
        candidates = [
            cls(math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows))), rows)
            for rows in range(1, max_hashes + 1)
        ]
        return [
            banding
            for banding in candidates
            if banding.rows == 1 or banding.bands * banding.rows <= max_hashes
        ][-1]

    def keys(self, elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a row of band keys per set of random 64-bit elements. Sets begin at ``starts``."""
        multipliers = arrays.scramble(np.arange(self.bands * self.rows)) | np.uint64(1)
        keys = np.zeros((self.bands, len(starts)), np.uint64)
        for hash_index, multiplier in enumerate(multipliers):
            min_hashes = np.minimum.reduceat(elements * multiplier, starts)
            keys[hash_index // self.rows] = arrays.scramble(
                keys[hash_index // self.rows] + min_hashes
            )
        return keys.T.view(np.int64)


def find_similar_components(
    sets: DataFrame,
    load_elements: Callable[[DataFrame], DataFrame],
    threshold: float,
    scratch: Scratch,
) -> DataFrame:
    """Return ``node`` and ``component`` for each set connected to a lower node by verified edges.

    ``sets`` has one row per distinct ``node``, with its ``bands`` and its number of ``copies``.
    ``load_elements`` takes a DataFrame of nodes and returns them with their distinct ``elements``.
    It is called only for nodes that share a bucket.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    banded = sets.select("node", "copies", F.explode("bands").alias("band"))
    colliding_bands = scratch.save(
        banded.groupBy("band").count().filter(F.col("count") > 1).drop("count")
    )
    members = scratch.save(banded.join(colliding_bands, "band", "left_semi"))
    elements = scratch.save(load_elements(members.select("node").distinct()))

    # The member with the most copies is likely the original, and so the most similar to the rest.
    pivots = members.groupBy("band").agg(
        F.max(F.struct("copies", "node"))["node"].alias("pivot")
    )
    non_pivots = skew_join_aggregate(members, pivots, "band").filter(
        F.col("node") != F.col("pivot")
    )
    non_pivots = scratch.save(non_pivots.drop("copies"))
    pivot_edges = _verified(non_pivots.select("node", "pivot"), elements, ratio)
    components = connected_components(pivot_edges, scratch)

    labelled = non_pivots.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    is_mixed = (F.min("component") < F.max("component")).alias("mixed")
    mixed_bands = labelled.groupBy("band").agg(is_mixed).filter("mixed")
    unresolved = skew_join_aggregate(labelled, mixed_bands, "band", "left_semi").select(
        "node", "component"
    )
    unresolved = scratch.save(unresolved.distinct().join(elements, "node"))
    candidates = _generate_candidate_pairs(
        _build_prefixes(unresolved, ratio, scratch), ratio
    )
    extra_edges = scratch.save(_verified(candidates, elements, ratio))
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(components.union(extra_edges), scratch)
    )


def _meets_similarity_threshold(
    overlap: Column, size: Column, other_size: Column, ratio: Fraction
) -> Column:
    """Check that Jaccard similarity is at least ``ratio``, using exact integer arithmetic."""
    overlap = overlap.cast("long")
    return (
        overlap * ratio.denominator >= (size + other_size - overlap) * ratio.numerator
    )


def _verified(pairs: DataFrame, elements: DataFrame, ratio: Fraction) -> DataFrame:
    overlap = F.size(F.array_intersect("elements", "other_elements"))
    return (
        skew_join_aggregate(elements, pairs.toDF("node", "other").distinct(), "node")
        .join(elements.toDF("other", "other_elements"), "other")
        .filter(
            _meets_similarity_threshold(
                overlap, F.size("elements"), F.size("other_elements"), ratio
            )
        )
        .select("node", "other")
    )


def _build_prefixes(sets: DataFrame, ratio: Fraction, scratch: Scratch) -> DataFrame:
    """Return each set's rarest shared elements, with the count ``remaining`` from each one onward.

    Sets that differ only in elements unique to them, such as instances of a template, are equally
    similar to every other set. If they are also similar to each other, one of them is chosen as
    their representative (``stand_in``).
    """
    size = F.col("size")
    remaining = F.col("remaining")
    element = F.explode("elements").alias("element")
    exploded = sets.select(
        "node", "component", F.size("elements").alias("size"), element
    )
    shared_elements = exploded.groupBy("element").count().filter(F.col("count") > 1)
    node_window = Window.partitionBy("node")
    prefixes = scratch.save(
        skew_join_aggregate(exploded, shared_elements, "element")
        .withColumn(
            "remaining",
            F.row_number().over(node_window.orderBy(F.desc("count"), "element")),
        )
        .withColumn(
            "template",
            F.xxhash64(size, F.bit_xor(F.xxhash64("element")).over(node_window)),
        )
        .filter(_meets_similarity_threshold(remaining, size, remaining, ratio))
        .drop("count")
    )
    collapsible = prefixes.filter(
        _meets_similarity_threshold(remaining, size, size, ratio)
    )
    representatives = collapsible.groupBy("template").agg(
        F.min("node").alias("stand_in")
    )
    prefixes = skew_join_aggregate(prefixes, representatives, "template", "left").drop(
        "template"
    )
    return scratch.save(prefixes.withColumn("stand_in", F.coalesce("stand_in", "node")))


def _generate_candidate_pairs(prefixes: DataFrame, ratio: Fraction) -> DataFrame:
    """Generate candidate pairs that, once verified, connect all sets meeting the threshold.

    With elements ordered from rare to common, the overlap of two sets is at most the number of
    elements either has from their first shared element onward. Sets are grouped by that count,
    size and component. Groups are paired first to avoid self-joining a large component.
    """
    size = F.col("size")
    remaining = F.col("remaining")
    representative_pairs = prefixes.filter(F.col("node") != F.col("stand_in")).select(
        "node", "stand_in"
    )
    prefixes = prefixes.filter(F.col("node") == F.col("stand_in")).drop("stand_in")
    group_columns = ["component", "size", "remaining"]
    smaller_group_columns = [f"smaller_{name}" for name in group_columns]
    smaller_prefixes = prefixes.filter(
        _meets_similarity_threshold(remaining, size, size, ratio)
    ).withColumnsRenamed({name: f"smaller_{name}" for name in ("node", *group_columns)})
    max_overlap = F.least("remaining", "smaller_remaining")
    smaller_groups = smaller_prefixes.select(
        "element", *smaller_group_columns
    ).distinct()
    group_pairs = skew_join_aggregate(
        prefixes.select("element", *group_columns).distinct(), smaller_groups, "element"
    )
    return (
        group_pairs.filter(F.col("component") != F.col("smaller_component"))
        .filter(F.col("smaller_size") <= size)
        .filter(
            _meets_similarity_threshold(max_overlap, size, F.col("smaller_size"), ratio)
        )
        .join(prefixes, ["element", *group_columns])
        .join(smaller_prefixes, ["element", *smaller_group_columns])
        .select(F.least("node", "smaller_node"), F.greatest("node", "smaller_node"))
        .union(representative_pairs)
    )
