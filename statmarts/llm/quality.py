"""An ordinal quality classifier trained on graded ratings, using hashed terms, stems and shapes."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.llm import arrays
from statmarts.llm.documents import broadcast_model, with_arrow_columns, working_tables
from statmarts.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal

FEATURE_BITS = 18
STEM_BYTES = 5

_TERM_BYTE_MASK = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# Word shapes map lowercase letters, uppercase letters and digits to one byte value per class.
_BYTE_TO_SHAPE = np.minimum(np.arange(256), 128)
for _alike in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
    _BYTE_TO_SHAPE[list(_alike.encode())] = ord(_alike[0])


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    max_entries: int = 6_000_000,
    penalty: float = 1e-3,
    iterations: int = 50,
) -> OrdinalModel:
    """Fit a model on ``ratings``, which has a ``doc_id`` and an integer ``grade`` (higher is better).

    Trains on a hash-ordered sample of at most ``max_examples`` untruncated rated documents, with at
    most ``max_entries`` nonzero features in total. Ratings with a null or no matching document are
    ignored. Duplicate ratings count once, and conflicting ratings are all used.
    """
    sampled_ratings = (
        ratings.select("doc_id", F.col("grade").cast("long")).dropna().distinct()
    )
    sampled_ratings = sampled_ratings.orderBy(F.xxhash64("doc_id", "grade")).limit(
        max_examples
    )
    rated_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ratings), "doc_id"
    )
    rated_docs = rated_docs.withColumn("draw", F.xxhash64("doc_id", "grade", "text"))
    featurized = with_arrow_columns(
        rated_docs, _extract_feature_lists, "features array<int>, values array<float>"
    )
    with working_tables(docs.sparkSession, "quality") as scratch:
        examples = scratch.save(
            featurized.drop("doc_id", "text").dropDuplicates(["draw"])
        )
        sizes = (
            examples.select("draw", F.size("features"))
            .orderBy("draw")
            .limit(max_examples)
        )
        sample_keys, entry_counts = (
            column.to_numpy() for column in sizes.toArrow().columns
        )
        keys_in_budget = sample_keys[np.cumsum(entry_counts) <= max_entries].tolist()
        sample = examples.filter(
            F.col("draw") <= max(keys_in_budget, default=None)
        ).toArrow()
    sample = sample.sort_by("draw")
    features, values = (
        sample[name].combine_chunks() for name in ("features", "values")
    )
    feature_matrix = SparseRows(
        arrays.get_offsets(features),
        features.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
    )
    return fit_ordinal(
        feature_matrix,
        sample["grade"].to_numpy(),
        1 << FEATURE_BITS,
        penalty,
        iterations,
    )


def grade_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Score documents, adding ``expected_grade``, ``tail_probability`` and ``kept``.

    The tail probability is P(grade >= ``min_grade``), and ``kept`` is true when it is at least
    ``min_probability``. Null text is treated as empty. Each row is scored independently, without
    splitting or truncation. A model fitted on no ratings returns null scores and keeps every row.
    """
    if len(model.grades):
        model_broadcast = broadcast_model(docs, model)

        def grade_batch(texts: pa.Array) -> list[np.ndarray]:
            local_model = model_broadcast.value
            probs = local_model.probabilities(
                _extract_features(texts).times(local_model.weights)
            )
            return [
                probs @ local_model.grades,
                probs @ (local_model.grades >= min_grade),
            ]

        graded = with_arrow_columns(
            docs, grade_batch, "expected_grade double, tail_probability double"
        )
    else:
        null_score = F.lit(None).cast("double")
        graded = docs.withColumns(
            {"expected_grade": null_score, "tail_probability": null_score}
        )
    meets_threshold = F.col("tail_probability") >= min_probability
    return graded.withColumn("kept", F.coalesce(meets_threshold, F.lit(True)))


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Map ``quality`` and ``toxic`` flags to grades: 0 (low quality), 1 (good but toxic), 2 (clean)."""
    quality, toxic = F.col("quality"), F.col("toxic")
    grade = F.when(quality == 0, 0).when(quality == 1, 2 - toxic)
    return labels.select("doc_id", grade.alias("grade"))


def _extract_features(texts: pa.Array) -> SparseRows:
    """Extract hashed term, stem, word shape and text length features, weighted by sqrt(frequency).

    Frequencies are relative to the text's word count. A stem is the prefix of a longer term. A shape
    combines the classes of a word's first and last bytes, its length bucket, and whether the bigram
    ending in that word occurred earlier in the text.
    """
    words = arrays.WordSpans(texts)
    terms = arrays.WordSpans(pc.utf8_lower(texts), _TERM_BYTE_MASK)
    prev_hashes = np.roll(words.hashes * (words.remaining > 1), 1)
    bigram_hashes = (
        prev_hashes * arrays.HASH_MULTIPLIER
        + words.hashes
        + arrays.scramble(words.owners)
    )
    shapes = (
        _BYTE_TO_SHAPE[words.data[words.starts]] << 16
        | _BYTE_TO_SHAPE[words.data[words.ends - 1]] << 8
        | np.frexp(words.ends - words.starts)[1] << 1
        | arrays.mark_duplicates(arrays.distinct(bigram_hashes)[1])
    )
    length_buckets = -1 - np.frexp(words.counts)[1]
    has_stem = terms.ends - terms.starts > STEM_BYTES
    stem_hashes = arrays.hash_strings(
        pc.binary_slice(terms.strings.filter(has_stem), 0, STEM_BYTES)
    )
    hashes = np.concatenate(
        [terms.hashes, stem_hashes, *map(arrays.scramble, (shapes, length_buckets))]
    )
    text_indices = np.concatenate(
        [terms.owners, terms.owners[has_stem], words.owners, np.arange(len(texts))]
    )
    mask = (1 << FEATURE_BITS) - 1
    keys = text_indices << FEATURE_BITS | hashes.view(np.int64) & mask
    keys, counts = np.unique(keys, return_counts=True)
    text_indices = keys >> FEATURE_BITS
    values = np.sqrt(
        counts / np.maximum(words.counts, terms.counts).clip(1)[text_indices]
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return SparseRows(offsets, keys & mask, values.astype(np.float32))


def _extract_feature_lists(texts: pa.Array) -> list[pa.Array]:
    matrix = _extract_features(texts)
    return [
        pa.ListArray.from_arrays(matrix.offsets, data)
        for data in (matrix.features, matrix.values)
    ]
