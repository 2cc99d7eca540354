"""The corpus operators as functions of a session and a folder that holds ``documents.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmarts.llm import (
    language,
    language_model,
    mixing,
    paragraphs,
    pieces,
    quality,
    repeats,
    repetition,
    simhash,
    unigram,
)
from statmarts.llm.documents import KEY_COLUMNS, join_results, in_fold


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the words sampled per document for a source mix with round-robin weights 1, 2 and 3."""
    docs = _read(spark, source)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repetition_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return repetition.evaluate_repetition(
        _read(spark, source).select("doc_id", "text")
    ).drop("text")


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(_read(spark, source))
    return groups.select("doc_id", "fingerprint", "component_id")


def piece_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return pieces.encode_texts(
        _read(spark, source), packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_grades(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's expected grade and probability of being clean, with a 20% holdout."""
    docs = _read(spark, source)
    held_out = in_fold(0, 5)
    ratings = quality.ratings_from_labels(_read(spark, source, "labels")).filter(
        ~held_out
    )
    graded = quality.grade_quality(
        docs, quality.fit_quality_model(docs, ratings), min_grade=2
    )
    result_columns = "expected_grade", "tail_probability", "kept"
    return graded.select("doc_id", held_out.alias("held_out"), *result_columns)


def repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a digest of the rest."""
    return repeats.remove_duplicate_substrings(_read(spark, source)).select(
        "doc_id",
        (F.octet_length("kept_bytes") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a neural network trained on 75% of the documents."""
    docs = _read(spark, source)
    held_out = in_fold(2, 4)
    predictions = language.identify_language(
        docs, language.fit_language_tagger(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_paragraphs(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text without the paragraphs and passages seen in earlier documents."""
    return paragraphs.remove_similar_paragraphs(_read(spark, source)).select(
        "doc_id",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.col("kept_text").alias("text"),
    )


def ngram_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under n-gram and unigram models fit on a 90% split."""
    docs = _read(spark, source)
    held_out = in_fold(0, 10)
    train_docs = docs.filter(~held_out)
    scores = language_model.compute_scores_by_key(
        docs, language_model.fit_ngram_model(train_docs)
    )
    base_scores = unigram.scores_by_key(docs, unigram.count_tokens(train_docs))
    scored = join_results(
        docs, scores.join(base_scores, list(KEY_COLUMNS)).hint("rebalance")
    )
    result_columns = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scored.select("doc_id", held_out.alias("held_out"), *result_columns)


def _read(spark: SparkSession, source: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")
