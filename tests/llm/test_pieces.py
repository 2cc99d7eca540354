import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from statmarts.errors import InputError
from statmarts.llm.backtracking import BacktrackingEncoder
from statmarts.llm.piece_model import read_model
from statmarts.llm.pieces import DEFAULT_MODEL_FILE, Tokenizer, decode_ids, encode_texts
from tests.llm.corpora import edge_case_rows

FRAGMENTS = [
    *" ▁\n\r\t",
    "   ",
    " " * 17,
    "the",
    "ing",
    "a" * 9,
    "=" * 7,
    "<s>",
    "日本",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
    "".join
)
IDS = (
    st.integers(0, 300)
    | st.integers(0, 31_999)
    | st.sampled_from([1, 2, 35, 172, 198, 28705])
)


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def codec(model_file) -> Tokenizer:
    return Tokenizer(read_model(model_file))


@given(st.lists(TEXTS, min_size=1, max_size=4))
@settings(deadline=None, max_examples=400)
def test_encode_matches_sentencepiece(codec, library, texts):
    ids, offsets = codec.encode(pa.array(texts))
    expected = library.encode(texts, add_bos=True, add_eos=True, num_threads=1)
    assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == expected


@given(st.lists(st.lists(IDS, max_size=8), min_size=1, max_size=4))
@settings(deadline=None, max_examples=400)
def test_decode_matches_sentencepiece_for_arbitrary_ids(codec, library, id_lists):
    expected = [library.decode(ids) if ids else "" for ids in id_lists]
    assert codec.decode(pa.array(id_lists, pa.list_(pa.int32()))) == expected


@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5), st.integers(0, 3), min_size=1
    ),
    st.text("abc", max_size=30),
)
@settings(deadline=None, max_examples=400)
def test_backtracking_matches_naive_bpe_for_arbitrary_scores_and_ties(scores, text):
    tokens = list(text)
    while merges := [
        (-scores[a + b], n)
        for n, (a, b) in enumerate(zip(tokens, tokens[1:]))
        if a + b in scores
    ]:
        _, index = min(merges)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    assert BacktrackingEncoder(scores).split(text) == tokens


def test_encodes_generated_documents_as_packed_ids(spark, tiny_source, library):
    docs_df = spark.read.parquet(f"{tiny_source}/documents.parquet")
    for row in encode_texts(docs_df, packed=True, round_trip=True).collect():
        ids = library.encode(row.text, add_bos=True, add_eos=True)
        assert (row.ids, row.decoded) == (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids),
        )


def test_handles_edge_case_rows(odd_docs, library):
    rows = decode_ids(encode_texts(odd_docs)).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert (row.ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            library.decode(ids),
        )


def test_handles_null_ids_and_empty_input(spark, no_docs):
    ids_df = spark.createDataFrame([(None,), ([],), ([1, None, 2],)], "ids array<long>")
    assert [row.decoded for row in decode_ids(ids_df).collect()] == ["", "", ""]
    assert encode_texts(no_docs).collect() == []


def test_rejects_non_bpe_model(model_file, tmp_path):
    # Synthetic model file: the real vocabulary, followed by a trainer spec that sets the type to unigram.
    (tmp_path / "unigram.model").write_bytes(
        Path(model_file).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(InputError, match="merge"):
        read_model(str(tmp_path / "unigram.model"))
