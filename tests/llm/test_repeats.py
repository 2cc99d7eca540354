import math
import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from statmarts.llm import repeats
from statmarts.llm.repeats import remove_duplicate_substrings
from statmarts.llm.run_length_index import RunLengthIndex
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, replace_words, edge_case_rows, generate_text

PASSAGES = st.lists(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes), max_size=5
)


def brute_force_repeats(rows: list[tuple], size: int) -> list[tuple]:
    ranked_docs = [
        (math.inf if row[0] is None else row[0], (row[1] or "").encode())
        for row in rows
    ]
    min_rank_by_window = {}
    for rank, content in sorted(ranked_docs):
        for start in range(len(content) - size + 1):
            min_rank_by_window.setdefault(content[start : start + size], rank)
    results = []
    for row, (rank, content) in zip(rows, ranked_docs):
        removal_mask = bytearray(len(content))
        for start in range(len(content) - size + 1):
            if min_rank_by_window[content[start : start + size]] < rank:
                removal_mask[start : start + size] = b"x" * size
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results.append((row[0], str(spans), len(content) - len(kept_bytes), kept_bytes))
    return results


def assert_matches_brute_force(docs_df, rows: list[tuple], size: int = 50) -> None:
    result_df = remove_duplicate_substrings(docs_df, size).select(
        "doc_id", "removed", "n_removed", "kept_bytes"
    )
    actual = [
        (i, str([*map(tuple, spans)]), n, kept_bytes)
        for i, spans, n, kept_bytes in result_df.collect()
    ]
    assert_same_rows(actual, brute_force_repeats(rows, size))


@given(PASSAGES, PASSAGES, st.integers(1, 12))
@settings(deadline=None, max_examples=300)
def test_matching_statistics_match_brute_force(passages, queries, max_length):
    expected = [
        max(
            n
            for n in range(min(max_length, len(query) - start) + 1)
            if not n or any(query[start : start + n] in passage for passage in passages)
        )
        for query in queries
        for start in range(len(query))
    ]
    index = RunLengthIndex(pa.array(passages, pa.binary()))
    assert (
        index.matching_statistics(pa.array(queries, pa.binary()), max_length).tolist()
        == expected
    )


def test_duplicate_passages_add_at_most_two_index_runs():
    passage = generate_text(0, 300).encode()
    single_index, repeated_index = (
        RunLengthIndex(pa.array([passage] * copies)) for copies in (1, 200)
    )
    assert repeated_index.runs <= single_index.runs + 2


def test_handles_duplicates_and_substrings_near_min_length(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PIECE_WINDOWS", 700)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 5000)
    original = generate_text("original", 400, "de")
    boilerplate = generate_text("notice", 30)
    texts = [
        *(replace_words(original, n, 7 * n) for n in range(40)),
        *[original] * 20,
        *(
            f"{generate_text(n, 20, 'es')}{n}{boilerplate[: 44 + n // 2]}{n}{generate_text(-n, 9)}"
            for n in range(30)
        ),
        *[generate_text("twice", 30) * 2, "é" * 30 + "ä", "é" * 30 + "ö"],
    ]
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    assert_matches_brute_force(documents(spark, rows), rows)


def test_handles_binary_alphabet_with_mostly_shared_anchors(spark):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 150)))) for n in range(80)]
    assert_matches_brute_force(documents(spark, rows), rows, size=13)


def test_kept_text_drops_partial_utf8_characters(spark):
    rows = [(1, "x" * 60 + "ä"), (2, "Grüße " + "x" * 60 + "ö!")]
    result = (
        remove_duplicate_substrings(documents(spark, rows)).filter("doc_id = 2").first()
    )
    assert (result.n_removed, result.kept_bytes[-2:], result.kept_text) == (
        61,
        b"\xb6!",
        "Grüße !",
    )


def test_handles_edge_case_rows(odd_docs):
    assert_matches_brute_force(odd_docs, edge_case_rows())


def test_handles_empty_input(no_docs):
    assert remove_duplicate_substrings(no_docs).count() == 0
