import math
import random
from collections import Counter

import numpy as np
import pytest

from statmarts.llm import bloom, language_model, unigram
from statmarts.llm.language_model import fit_ngram_model, score_texts
from statmarts.llm.queries import ngram_scores
from statmarts.llm.unigram import count_tokens, score_unigrams
from tests.comparing import assert_same_rows
from tests.llm.corpora import ascii_lower, documents, edge_case_rows, words_of

END_TOKEN = ""


def reference_tokens(text: str | None) -> list[str]:
    return [*words_of(ascii_lower(text)), END_TOKEN]


def chain(seed: int) -> str:
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, states = random.Random(seed), [0]
    for _ in range(150):
        states.append((3 * states[-1] + rng.randrange(3)) % 50)
    return " ".join(f"w{state}" for state in states)


def reference_ngrams(text: str, order: int) -> list[list[tuple]]:
    tokens = (END_TOKEN, *reference_tokens(text))
    ends = range(2, len(tokens) + 1)
    return [
        [tokens[end - n : end] for n in range(1, min(order, end) + 1)] for end in ends
    ]


def test_bloom_filter_counts_stay_within_error_bounds():
    rng = np.random.default_rng(0)
    keys, unseen_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = np.append(rng.zipf(1.7, len(keys) - 1), 10**15)
    bits = np.frombuffer(bloom.build_shard(keys, counts), np.uint8)
    bloom_filter = bloom.LogFrequencyBloomFilter(bits, np.array([0, len(bits)]))
    count_ratios = bloom.dequantize_counts(bloom_filter.levels(keys)) / counts
    assert count_ratios.min() > 0.85 and np.mean(count_ratios > 1.21) < 0.015
    assert np.mean(bloom_filter.levels(unseen_keys) > 0) < 0.015


@pytest.mark.parametrize("order", [2, 3])
def test_scores_approximate_exact_count_scores(spark, order):
    train_texts = [chain(seed) for seed in range(200)]
    counts = Counter(
        g
        for text in train_texts
        for ngrams in reference_ngrams(text, order)
        for g in ngrams
    )
    total = sum(count + 0.1 for ngram, count in counts.items() if len(ngram) == 1) + 0.1

    def interpolate_probability(ngrams: list[tuple]) -> float:
        prob = (counts[ngrams[0]] + 0.1) / total
        for ngram in ngrams[1:]:
            weight = 0.8 * counts[ngram[:-1]] / (counts[ngram[:-1]] + 200)
            prob += weight * (counts[ngram] / max(counts[ngram[:-1]], 1) - prob)
        return prob

    texts = [chain(1000), " ".join(reversed(chain(1000).split()))]
    model = fit_ngram_model(documents(spark, list(enumerate(train_texts))), order)
    docs_df = documents(spark, list(enumerate(texts)))
    scored_df = score_texts(docs_df, model, max_trust=0.8, half_trust_count=200)
    original_row, reversed_row = sorted(scored_df.collect())
    for row in original_row, reversed_row:
        expected = sum(
            math.log10(interpolate_probability(ngrams))
            for ngrams in reference_ngrams(row.text, order)
        )
        assert row.score == pytest.approx(expected, rel=0.08)
    assert 10 * original_row.perplexity < reversed_row.perplexity


def test_model_outperforms_baseline_on_held_out_documents(spark, small_source):
    rows = ngram_scores(spark, small_source).filter("held_out").collect()
    assert sum(row.score for row in rows) > sum(row.base_score for row in rows)


def test_shuffle_and_broadcast_scores_match_on_edge_case_rows(odd_docs, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 500_000)
    model = fit_ngram_model(odd_docs.filter("doc_id != 10"))
    broadcast_rows = (
        score_texts(odd_docs, model).select("doc_id", "score", "perplexity").collect()
    )
    assert model.shards > 1 and len(broadcast_rows) == len(edge_case_rows())
    assert all(-math.inf < row.score < 0 for row in broadcast_rows)
    monkeypatch.setattr(language_model, "MAX_BROADCAST_BYTES", 0)
    shuffled_df = score_texts(odd_docs, model).select("doc_id", "score", "perplexity")
    assert_same_rows(shuffled_df, broadcast_rows)


def test_unigram_scores_match_brute_force_on_edge_case_rows(odd_docs, monkeypatch):
    monkeypatch.setattr(unigram, "COMMON_SHARE", 1e-3)
    counts = Counter(
        t
        for row in edge_case_rows()
        if row[3] == "books"
        for t in reference_tokens(row[1])
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    rows = score_unigrams(
        odd_docs, count_tokens(odd_docs.filter("source = 'books'"))
    ).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        token_counts = np.array([counts[token] for token in reference_tokens(row.text)])
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.train_tokens == counts.total()
        assert row.base_score == pytest.approx(
            np.log10((token_counts + 0.1) / total).sum(), rel=1e-10
        )


def test_models_handle_empty_input(spark, no_docs):
    model = fit_ngram_model(no_docs)
    counts = count_tokens(no_docs)
    (row,) = score_unigrams(
        score_texts(documents(spark, [(1, "a b")]), model), counts
    ).collect()
    assert (row.score, row.base_score, row.n_tokens, row.n_known) == (0, 0, 3, 0)
    assert score_unigrams(score_texts(no_docs, model), counts).collect() == []
