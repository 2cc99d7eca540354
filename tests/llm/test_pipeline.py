import hashlib
import os
import struct

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from statmarts.llm.__main__ import main
from statmarts.llm.pieces import DEFAULT_MODEL_FILE
from tests.llm.corpora import documents, generate_text, words_of


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )


def test_each_stage_produces_expected_output(spark, tmp_path, library):
    passage = generate_text("passage", 60)
    clean_texts = {n: f"{n}: {generate_text(n, 100)}" for n in range(30)} | {
        30: f"{generate_text(30, 40)} {passage}"
    }
    dirty_texts = {
        40: "spam " * 90,
        41: None,
        42: clean_texts[7].upper(),
        43: f"{generate_text(43, 70)}.{passage}",
    }
    texts = clean_texts | dirty_texts
    docs_df = documents(
        spark, [(n, text, "en", "aab"[n % 3]) for n, text in texts.items()]
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs_df.collect())

    filtered, deduplicated, trimmed, mixed, encoded = stage_outputs
    assert sorted(row.doc_id for row in filtered) == [*clean_texts, 42, 43]
    assert sorted(row.doc_id for row in deduplicated) == [*clean_texts, 43]
    assert {row.doc_id: row.text for row in trimmed} == clean_texts | {
        43: f"{generate_text(43, 70)}."
    }
    assert all(row.n_chars == len(row.text) for row in trimmed) and set(mixed) < set(
        trimmed
    )
    word_counts = [
        sum(len(words_of(row.text)) for row in mixed if row.source == s) for s in "ab"
    ]
    assert word_counts == pytest.approx([3200 / 3, 6400 / 3], abs=101)
    expected = [
        (row.doc_id, library.encode(row.text, add_bos=True, add_eos=True))
        for row in mixed
    ]
    assert sorted((row.doc_id, row.ids) for row in encoded if row.lossless) == sorted(
        expected
    )


def test_handles_edge_case_rows(spark, odd_source):
    encoded_df = corpus_pipeline.run(spark, odd_source)
    rows = encoded_df.select(
        "doc_id", "lossless", F.size("ids") == F.col("n_tokens")
    ).collect()
    assert rows and set(rows) <= {(doc_id, True, True) for doc_id in (1, 10, -11, None)}


def test_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_runs_query(spark, tmp_path, odd_source, odd_docs, library):
    expected = set()
    for doc_id, text in odd_docs.select("doc_id", "text").collect():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        expected.add(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    main(["piece_round_trip", odd_source, str(tmp_path / "digests")])
    assert set(spark.read.parquet(str(tmp_path / "digests")).collect()) == expected
