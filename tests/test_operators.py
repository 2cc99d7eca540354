"""Tests comparing the generic operators with brute-force implementations."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from statmarts.operators import joins, pairs
from statmarts.operators.components import connected_components
from statmarts.operators.neighbours import find_nearest_neighbours
from statmarts.operators.quantiles import gini, percentile, compute_rank_ranges
from statmarts.operators.ranking import add_row_numbers, top_n_per_group
from statmarts.runtime.scratch import Scratch
from tests.comparing import assert_same_rows, rows_of

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_numbers_are_consecutive_across_partitions_and_ties(spark, settings):
    values = [
        7 if n % 3 == 0 else None if n % 50 == 1 else n * 37 % 101 for n in range(3000)
    ]
    df = spark.createDataFrame([(value,) for value in values], "x long")
    with settings(NO_COALESCE_CONF):
        numbered = rows_of(add_row_numbers(df, ["x desc"]))
    descending = sorted(
        values, key=lambda value: -1 if value is None else value, reverse=True
    )
    assert_same_rows(numbered, enumerate(descending, 1))


def test_top_n_includes_ties_only_when_requested(spark):
    df = spark.createDataFrame([(1, x) for x in (9, 8, 8, 8, 7)], "key long, x long")
    for with_ties, expected in [(True, [1, 2, 2, 2]), (False, [1, 2])]:
        top_df = top_n_per_group(df, ["key"], ["x desc"], 2, with_ties)
        assert sorted(rank for _, _, rank in rows_of(top_df)) == expected


def test_order_statistics_are_exact(spark):
    rng = random.Random(2)
    groups = {
        1: [
            rng.choice([0.0, 5.0, 1000 + rng.random(), rng.gauss(0, 1e6)])
            for _ in range(2000)
        ],
        2: [3.0],
        3: [1.0, 1e300],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    ranked_df = compute_rank_ranges(
        spark.createDataFrame(rows, "key long, x double"), ["key"], "x"
    )
    quantiles = [0, 0.25, 0.5, 0.99, 1]
    result_df = ranked_df.groupBy("key").agg(
        *(percentile("x", q) for q in quantiles), gini("x")
    )

    def compute_expected_stats(values):
        weights = 2 * np.arange(len(values)) + 1 - len(values)
        return *np.quantile(values, quantiles), weights @ np.sort(values) / len(
            values
        ) / sum(values)

    assert_same_rows(
        result_df,
        [(key, *compute_expected_stats(values)) for key, values in groups.items()],
    )


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, monkeypatch):
    monkeypatch.setattr(pairs, "ROWS_PER_SLICE", 5)
    rows = [("big", 60, n) for n in range(60)] + [("small", 2, n) for n in range(2)]
    left_df = spark.createDataFrame(rows, "key string, size long, a long")
    right_df = left_df.withColumnRenamed("a", "b")
    joined_df = pairs.salted_join(left_df, right_df, ["key"], "size", "a")
    assert_same_rows(joined_df, left_df.join(right_df, ["key", "size"]))
    partition_counts = joined_df.groupBy(F.spark_partition_id()).count()
    assert max(count for _, count in rows_of(partition_counts)) < 60 * 60 / 2


@pytest.mark.parametrize(
    "words", [1, 16, 2**20], ids=["full filter", "crowded", "roomy"]
)
def test_split_by_keys_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    keys = [(text, n) for text in ("a", "", None) for n in (None, *range(-200, 200))]
    df = spark.createDataFrame(keys * 2, "text string, n long")
    keys_df = spark.createDataFrame(keys[::7], "text string, n int")
    candidates, unmatched = map(
        rows_of, joins.split_by_keys(df, keys_df, ["text", "n"])
    )
    assert_same_rows(candidates + unmatched, keys * 2)
    assert not set(unmatched) & set(keys[::7])


def test_one_edit_pairs_match_brute_force(spark):
    alphabet = "ab\U00020bb7"
    words = [
        "".join(word)
        for n in range(1, 5)
        for word in itertools.product(alphabet, repeat=n)
    ]
    words += ["x" * 1000, "x" * 999 + "y", "x" * 500 + "z" + "x" * 500]

    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return len(longer) == len(shorter) + 1 and any(
            longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
        )

    df = spark.createDataFrame(
        [(1, w) for w in words] + [(2, "c")], "block long, word string"
    )
    expected = [
        (1, a, b)
        for a, b in itertools.combinations(sorted(words), 2)
        if is_one_edit_apart(a, b)
    ]
    assert_same_rows(pairs.find_one_edit_pairs(df, ["block"], "word"), expected)


def test_long_chain_forms_single_connected_component(spark):
    shuffled_ids = random.Random(3).sample(range(1000, 1200), 200)
    edges = [
        *itertools.pairwise(range(300)),
        *itertools.pairwise(shuffled_ids),
        (5000, 5000),
    ]
    with Scratch(spark, "test") as scratch:
        result_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), scratch
        )
        expected = [(n, 0) for n in range(1, 300)] + [
            (n, 1000) for n in range(1001, 1200)
        ]
        assert_same_rows(result_df, expected)


@pytest.mark.parametrize("count", [1, 4, 400])
def test_nearest_neighbours_are_exact_with_duplicate_points_and_an_outlier(
    spark, count
):
    rng = random.Random(4)
    points = [(-90_000, 7, 7)] + [
        (0, 0, 0) if n % 3 == 0 else tuple(int(rng.gauss(0, 30)) for _ in "xyz")
        for n in range(count - 1)
    ]
    rows = [(key, *point) for key, point in enumerate(points)]
    expected = []
    for key, point in enumerate(points):
        candidates = [
            (round(math.dist(point, p) ** 2), n)
            for n, p in enumerate(points)
            if n != key
        ]
        expected += [
            (key, r, n, float(d)) for r, (d, n) in enumerate(sorted(candidates)[:5], 1)
        ]
    df = spark.createDataFrame(rows, "id long, x long, y long, z long")
    assert_same_rows(find_nearest_neighbours(df, "id", ["x", "y", "z"], 5), expected)
