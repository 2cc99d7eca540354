import math
import random
from collections import Counter, defaultdict

import pytest

from statmarts.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from tests.llm.corpora import documents, edge_case_rows, words_of


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def assert_systematic_sample(plan_rows: list) -> None:
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        assert row.size == len(words_of(row.text))
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        source_size = sum(row.size for row in rows)
        target = rows[0].target
        assert {(row.source_size, row.target) for row in rows} == {
            (source_size, target)
        }
        sampled_size = sum(row.size * row.copies for row in rows)
        assert abs(sampled_size - target) <= max(row.size for row in rows)
        for row in rows:
            sampling_rate = target / source_size if row.size else 0
            assert math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate)


def test_caps_targets_and_redistributes_excess(spark):
    sizes = {"a": 1000, "b": 10, "c": 130, "d": 60}
    docs_df = documents(
        spark, [(1, "w " * size, "en", source) for source, size in sizes.items()]
    )
    plan_rows = plan_mix(docs_df, make_weights_df(spark, a=2, b=7, c=1)).collect()
    # b hits the upsampling cap immediately, and c once it gets a third of the remainder; d has no weight.
    assert {row.source: row.target for row in plan_rows} == {
        "a": 780,
        "b": 30,
        "c": 390,
        "d": 0,
    }
    assert_systematic_sample(plan_rows)


def test_skewed_source_meets_target_regardless_of_partitioning(spark, settings):
    rng = random.Random(1)
    sizes = [rng.choice([7, 7, rng.randint(1, 300)]) for _ in range(3000)]
    rows = [(n, "w " * size, "en", rng.choice("aaabc")) for n, size in enumerate(sizes)]
    docs_df = documents(spark, rows)
    weights_df = make_weights_df(spark, a=1, b=2, c=3)
    plan_rows = plan_mix(docs_df, weights_df).collect()
    assert_systematic_sample(plan_rows)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_rows = mix_sources(docs_df.repartition(5), weights_df).collect()
    assert Counter(row.doc_id for row in mixed_rows) == +Counter(
        {r.doc_id: r.copies for r in plan_rows}
    )


def test_handles_edge_case_rows(odd_docs):
    weights_df = assign_round_robin_weights(odd_docs)
    assert dict(weights_df.collect()) == {
        "": 1,
        "books": 2,
        "web": 3,
        "Éditions": 1,
        None: 2,
    }
    plan_df = plan_mix(odd_docs, weights_df)
    assert "Python" not in plan_df._jdf.queryExecution().executedPlan().toString()
    rows = plan_df.collect()
    assert len(rows) == len(edge_case_rows())
    assert_systematic_sample(rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    mixed_df = mix_sources(odd_docs, weights_df)
    assert mixed_df.dtypes == odd_docs.dtypes
    assert mixed_df.count() == sum(row.copies for row in rows)


def test_handles_empty_input(no_docs):
    assert mix_sources(no_docs, assign_round_robin_weights(no_docs)).count() == 0
