from collections import Counter, defaultdict

import pytest

from statmarts.llm.repetition import (
    MAX_NGRAM_COVERAGE,
    drop_repetitive_documents,
    evaluate_repetition,
)
from tests.llm.corpora import documents, edge_case_rows, generate_text, words_of


def words_in_repeated_ngrams(
    words: list[str], n: int, with_firsts: bool = False
) -> list[str]:
    starts_by_ngram = defaultdict(list)
    for start in range(len(words) - n + 1):
        starts_by_ngram[tuple(words[start : start + n])].append(start)
    repeat_starts = [
        s
        for starts in starts_by_ngram.values()
        if len(starts) > 1
        for s in starts[not with_firsts :]
    ]
    return [
        words[index]
        for index in {start + k for start in repeat_starts for k in range(n)}
    ]


def reference_metrics(text: str | None) -> dict:
    words = words_of(text)
    lines = (text or "").split("\n")
    duplicate_lines = [
        line for n, line in enumerate(lines) if words_of(line) and line in lines[:n]
    ]
    word_chars = len("".join(words))
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(words_in_repeated_ngrams(words, 3, with_firsts=True)),
        "line_coverage": len("".join(words_of(" ".join(duplicate_lines))))
        / max(word_chars, 1),
    } | {
        f"coverage_{n}": len("".join(words_in_repeated_ngrams(words, n)))
        / max(word_chars, 1)
        for n in MAX_NGRAM_COVERAGE
    }


def test_metrics_match_brute_force(spark, odd_docs, tiny_source):
    generated_df = spark.read.parquet(f"{tiny_source}/documents.parquet")
    rows = evaluate_repetition(odd_docs).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows + evaluate_repetition(generated_df).collect():
        expected = reference_metrics(row.text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_sets_base_failed_and_kept_flags(spark):
    repeated_phrase = generate_text("refrain", 12)
    expected_by_text = {
        generate_text(1, 49): (True, False),
        generate_text(2, 50): (False, True),
        "echo " * 60: (True, False),
        f"{repeated_phrase} {generate_text(3, 70)} {repeated_phrase}": (False, False),
        f"{repeated_phrase} {generate_text(4, 700)} {repeated_phrase}": (False, True),
        "".join(
            f"Subscribe-to-our-newsletter\n{generate_text(n, 10)}\n" for n in range(8)
        ): (False, False),
        None: (True, False),
    }
    rows = evaluate_repetition(
        documents(spark, list(enumerate(expected_by_text)))
    ).collect()
    assert {row.text: (row.base_failed, row.kept) for row in rows} == expected_by_text


def test_metric_equal_to_threshold_passes(spark):
    half_repeated_text = " ".join(
        [*(f"w{n}" for n in range(15))] * 2 + [f"x{n}" for n in range(30)]
    )
    (row,) = evaluate_repetition(
        documents(spark, [(1, half_repeated_text)]), max_ngram_coverage={}
    ).collect()
    assert (row.n_words, row.n_repeat_words, row.kept) == (60, 30, True)


def test_filtering_preserves_input_schema_and_values(odd_docs, no_docs):
    filtered_df = drop_repetitive_documents(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes
    actual = Counter(
        (row.doc_id, row.kept) for row in filtered_df.select("doc_id", "kept").collect()
    )
    assert actual == Counter(
        (doc_id, "extra") for doc_id in (1, 1, 1, 2, 10, -11, None, None)
    )
    assert drop_repetitive_documents(no_docs).count() == 0
