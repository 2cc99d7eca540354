import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from statmarts.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
    words_of,
)
from tests.llm.graphs import components


def fingerprint(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close(fingerprints: list[int], max_distance: int) -> list[tuple]:
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def brute_force_simhash(rows: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(row[1]) for row in rows]
    component_by_fp = components(fingerprints, close(fingerprints, 2))
    members = [
        (component_by_fp[fp], row[0])
        for row, fp in zip(rows, fingerprints)
        if row[0] is not None
    ]
    min_doc_ids = dict(sorted(members, reverse=True))
    return [
        (row[0], f"{fp:016x}", min_doc_ids.get(component_by_fp[fp]))
        for row, fp in zip(rows, fingerprints)
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [
        replace_words(generate_text(n % 4, 1500), *range(n, 3 * n, 17))
        for n in range(120)
    ]
    rows = list(
        zip(random.Random(0).sample(range(1000), 170), texts + [texts[5].upper()] * 50)
    )
    expected = brute_force_simhash(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    result_df = group_near_duplicates(documents(spark, rows))
    assert_same_rows(
        result_df.select("doc_id", "fingerprint", "component_id"), expected
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_ball_hashing_components_match_all_pairs_comparison(spark, distance):
    rng, fingerprints = random.Random(distance), [0]
    for _ in range(150):
        flip_mask = sum(
            1 << bit for bit in rng.sample([*range(12), 63], rng.randint(1, 6))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = (
        np.array(sorted(set(fingerprints)), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(fingerprints_df, distance).collect()
    assert components(fingerprints, edges) == components(
        fingerprints, close(fingerprints, distance)
    )


def test_handles_edge_case_rows(odd_docs):
    expected = brute_force_simhash(edge_case_rows())
    result_df = group_near_duplicates(odd_docs)
    assert_same_rows(
        result_df.select("doc_id", "fingerprint", "component_id"), expected
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    expected_ids = [1, 1, 3, 6, 7, 8, 9, 10, -11, 2**40, None]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0
