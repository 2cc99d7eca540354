import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from statmarts.llm import imatch
from statmarts.llm.imatch import (
    SUBSET_FRACTIONS,
    add_fingerprints,
    build_lexicon,
    fingerprint_similarity,
)
from tests.llm.corpora import documents, edge_case_rows, generate_text

TEXTS = [f"the {generate_text(n, 300)}" for n in range(100)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(
        documents(spark, list(enumerate(TEXTS))), min_idf=2.5, max_idf=4
    )


def collect_fingerprints(spark, lexicon_df, texts: list[str]) -> list[str]:
    rows = add_fingerprints(
        documents(spark, list(enumerate(texts))), lexicon_df
    ).collect()
    return [row.fingerprint for row in sorted(rows)]


def test_lexicon_contains_only_terms_in_idf_range(spark, lexicon):
    doc_freqs = Counter(term for text in TEXTS for term in set(text.split()))
    max_doc_freq = math.ceil(100 / math.exp(2.5))
    expected_df = spark.createDataFrame(
        [(t,) for t, n in doc_freqs.items() if 2 <= n <= max_doc_freq], ["term"]
    )
    assert sorted(lexicon.collect()) == sorted(
        expected_df.select(F.xxhash64("term")).collect()
    )


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark, lexicon, monkeypatch):
    words = TEXTS[0].split()
    variants = [TEXTS[0], ", ".join(words[:0:-1] * 2).upper(), f"{TEXTS[0]} unheard-of"]
    fingerprints = collect_fingerprints(spark, lexicon, variants)
    monkeypatch.setattr(imatch, "MAX_BROADCAST_TERMS", 0)
    assert len({*fingerprints, *collect_fingerprints(spark, lexicon, variants)}) == 1
    assert len(fingerprints[0].split("-")) == len(SUBSET_FRACTIONS)


def test_similarity_decreases_with_edit_size(spark, lexicon):
    original_words = TEXTS[0].split()
    other_words = TEXTS[1].split()
    texts = [" ".join(other_words[:n] + original_words[n:]) for n in (0, 15, 90, 301)]
    fingerprints = [*map(F.lit, collect_fingerprints(spark, lexicon, texts))]
    similarities = [
        fingerprint_similarity(fingerprints[0], other) for other in fingerprints
    ]
    identical, small_edit, large_edit, unrelated = (
        spark.range(1).select(similarities).first()
    )
    assert 1 == identical > small_edit > large_edit > unrelated == 0


def test_handles_edge_case_rows(odd_docs):
    fingerprinted_df = add_fingerprints(odd_docs, build_lexicon(odd_docs))
    assert (
        "Python" not in fingerprinted_df._jdf.queryExecution().executedPlan().toString()
    )
    rows = fingerprinted_df.collect()
    assert len(rows) == len(edge_case_rows())
    pairs = {((row.text or "").strip(), row.fingerprint) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def test_handles_empty_input(no_docs):
    assert add_fingerprints(no_docs, build_lexicon(no_docs)).collect() == []
