"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the source table directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmarts.llm import mixing, pieces, repeats, repetition, simhash
from statmarts.llm.documents import working_tables
from statmarts.runtime.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return repetition.drop_repetitive_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash fingerprint, keeping the first document in each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_bytes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document and drop any documents left empty."""
    return repeats.deduplicate_substrings(docs, min_bytes=50)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that source word counts follow round-robin weights of 1, 2 and 3."""
    return mixing.mix_sources(docs, mixing.assign_round_robin_weights(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding its token IDs, token count and decoded text."""
    encoded = pieces.encode_texts(docs, round_trip=True)
    return encoded.withColumn(
        "lossless", F.col("decoded").eqNullSafe(F.col("text"))
    ).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_bytes),
    ("mix_sources", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet``. Each result is stored as Parquet and reread."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *intermediate_stages, (_, final_stage) = STAGES
    with working_tables(spark, "corpus-stages") as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "corpus")
