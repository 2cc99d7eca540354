import random
from itertools import combinations

import pytest

from statmarts.llm import similarity
from statmarts.llm.paragraphs import paragraph_classes, remove_similar_paragraphs
from statmarts.llm.passages import repeated_passages
from statmarts.llm.similarity import Banding, find_similar_components
from statmarts.runtime.scratch import Scratch
from tests.llm.corpora import (
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
    words_of,
)
from tests.llm.graphs import components


def find_similar_pairs(sets: dict) -> list[tuple]:
    pairs = combinations(sets, 2)
    return [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.8, 0.95, 1])
def test_tuned_banding_meets_target_recall(threshold):
    banding = Banding.tuned(threshold, recall=0.999)
    assert 1 - (1 - threshold**banding.rows) ** banding.bands >= 0.999


def test_finds_all_components_when_dissimilar_sets_share_a_bucket(spark):
    rng, sets = random.Random(0), {0: set(range(20))}
    for node in range(1, 200):
        sets[node] = sets[rng.randrange(node)] ^ set(
            rng.sample(range(40), rng.randint(1, 7))
        )
    expected = components(sets, find_similar_pairs(sets))
    assert 10 < len(set(expected.values())) < 100
    rows = [(node, 1, [7], sorted(elements)) for node, elements in sets.items()]
    sets_df = spark.createDataFrame(
        rows, "node long, copies long, bands array<long>, e array<long>"
    )

    def get_elements(nodes_df):
        return sets_df.join(nodes_df, "node").select(
            "node", sets_df.e.alias("elements")
        )

    with Scratch(spark, "test") as scratch:
        actual = dict(
            find_similar_components(sets_df, get_elements, 0.8, scratch).collect()
        )
    assert {node: actual.get(node, node) for node in sets} == expected


def test_paragraph_clusters_match_brute_force(spark):
    rng = random.Random(0)
    originals = [generate_text(size, size, "de") for size in (25, 49, 60, 120, 200)]
    lines = [
        replace_words(text, *rng.sample(range(130), rng.randint(0, 4)))
        for text in originals * 25
    ]
    words_by_doc = dict(enumerate(map(words_of, lines)))
    shingles = {
        n: set(zip(*(words_by_doc[n][k:] for k in range(5)))) for n in words_by_doc
    }
    docs_df = documents(
        spark, [(n, f"Ä title\n{line}\n") for n, line in enumerate(lines)]
    )
    actual = {row.id: row.first_id for row in paragraph_classes(docs_df).collect()}
    assert actual == components(shingles, find_similar_pairs(shingles))


def test_variants_of_missing_original_avoid_all_pairs_comparison(spark, monkeypatch):
    words = generate_text("original", 60).split()
    pair_counts = []
    original_verify = similarity._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(similarity, "_verified", count_and_verify)
    variants = [
        " ".join([*words[: n % 60], str(n), *words[n % 60 + 1 :]]) for n in range(3000)
    ]
    clusters_df = paragraph_classes(documents(spark, list(enumerate(variants))))
    assert clusters_df.groupBy("first_id").count().collect() == [(0, 3000)]
    pivot_pairs_per_doc, other_pairs_per_doc = (
        count / len(variants) for count in pair_counts
    )
    assert (
        pivot_pairs_per_doc <= Banding.tuned(0.8, 0.999).bands
        and other_pairs_per_doc < 2
    )


def test_removes_near_duplicate_paragraphs_and_repeated_passages(spark):
    paragraph = generate_text("paragraph", 45)
    passage = generate_text("passage", 50)
    unique = generate_text("own", 40)
    texts = {
        1: f"{generate_text(1, 80)} {passage} {generate_text(2, 80)}\n{paragraph}\nAll rights reserved.",
        2: f"{unique}\n{replace_words(paragraph, 20).upper()}\n{unique}\nAll rights reserved.",
        3: f"Größe\n{replace_words(paragraph, 0, 44).upper()}\nEnd",
        **{
            n: f"{generate_text(n, 90, 'es')} ({n} {passage} {n}) {generate_text(-n, 70)}"
            for n in range(4, 30)
        },
    }
    rows = remove_similar_paragraphs(documents(spark, list(texts.items()))).collect()
    kept_texts = {row.doc_id: row.kept_text for row in rows}
    assert (kept_texts[1], kept_texts[2], kept_texts[3]) == (
        texts[1],
        texts[2],
        "Größe\nEnd",
    )
    for n in range(4, 30):
        assert (
            kept_texts[n]
            == f"{generate_text(n, 90, 'es')} ({n}  {n}) {generate_text(-n, 70)}"
        )


def test_keeps_repeated_text_below_min_passage_length(spark):
    texts = [
        (n, f"{generate_text(n, 90)} ({n} {generate_text('quote', 49)} {n})")
        for n in range(20)
    ]
    assert (
        remove_similar_paragraphs(documents(spark, texts))
        .filter("n_removed > 0")
        .isEmpty()
    )


@pytest.mark.parametrize("length", [1, 12, 50])
def test_repeated_passages_match_brute_force(spark, length):
    rng = random.Random(length)
    pool = words_of(generate_text("pool", 900, "de")) + ["echo"] * 90
    words_by_doc = {}
    for doc_id in range(60):
        starts = rng.choices(range(len(pool)), k=rng.randint(0, 4)) * rng.randint(1, 2)
        words_by_doc[doc_id] = [
            w for start in starts for w in pool[start : start + rng.randint(5, 120)]
        ]
    words_by_doc |= {60: words_by_doc[7], 61: words_by_doc[8] + words_by_doc[9]}
    texts = {
        n: "".join(w + rng.choice(" \n\t") for w in words_by_doc[n])
        for n in words_by_doc
    }

    seen, expected = set(), set()
    for doc_id, words in words_by_doc.items():
        windows = [tuple(words[n : n + length]) for n in range(len(words) - length + 1)]
        starts = [n for n, window in enumerate(windows) if window in seen]
        expected |= {(doc_id, start + n) for start in starts for n in range(length)}
        seen.update(windows)

    actual = set()
    for span in repeated_passages(
        documents(spark, list(texts.items())), length
    ).collect():
        start_word, end_word = (
            len(texts[span.id].encode()[:n].split()) for n in (span.start, span.end)
        )
        actual |= {(span.id, n) for n in range(start_word, end_word)}
    assert expected and actual == expected


def test_handles_edge_case_rows(odd_docs):
    rows = remove_similar_paragraphs(odd_docs).collect()
    assert len(rows) == len(edge_case_rows())
    duplicated_text = edge_case_rows()[0][1]
    for row in rows:
        assert (row.n_removed > 0) == (row.text == duplicated_text)
        assert len(row.kept_text.encode()) + row.n_removed == len(
            (row.text or "").encode()
        )


def test_handles_empty_input(no_docs):
    assert remove_similar_paragraphs(no_docs).collect() == []
