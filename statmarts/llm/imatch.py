"""I-Match fingerprints with lexicon randomization, using only DataFrame operations.

See Chowdhury et al., "Collection Statistics for Fast Duplicate Document Detection", 2002, and
Kołcz, Chowdhury and Alspector, "Improved Robustness of Signature-Based Near-Replica Detection via
Lexicon Randomization", 2004. Terms are lowercased alphanumeric tokens, stored as hashes.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmarts.llm.documents import (
    KEY_COLUMNS,
    join_results,
    select_keyed_texts,
    store,
    text_or_empty,
)

# Fraction of the lexicon sampled into each subset. Large subsets match between near-duplicates.
# Small subsets contain few terms even for long texts, so some still match after a large edit.
SUBSET_FRACTIONS = tuple(1 / (1 + i**2 / 2) for i in range(32))

# Lexicons with up to this many terms (8 bytes each) are broadcast. Larger ones use a shuffle join.
MAX_BROADCAST_TERMS = 2_000_000


def build_lexicon(
    docs: DataFrame, min_idf: float = 3.0, max_idf: float = 9.0
) -> DataFrame:
    """Return each ``term`` whose natural-log IDF is between ``min_idf`` and ``max_idf``.

    The maximum document frequency is rounded up so that small corpora still produce a lexicon.
    Lexicon size does not grow with the corpus: it is at most exp(``max_idf``) times the mean number
    of terms per document. Every row counts as a document, including nulls and duplicates.
    """
    num_docs = docs.count()
    min_doc_freq = num_docs * math.exp(-max_idf)
    max_doc_freq = math.ceil(num_docs * math.exp(-min_idf))
    grouped_terms = docs.select(F.explode(_terms()).alias("term")).groupBy(
        F.xxhash64("term").alias("term")
    )
    return store(
        grouped_terms.count()
        .filter(F.col("count").between(min_doc_freq, max_doc_freq))
        .drop("count"),
        "lexicon",
    )


def add_fingerprints(docs: DataFrame, lexicon: DataFrame, **options) -> DataFrame:
    """Add a ``fingerprint`` column to the documents using :func:`compute_fingerprints`."""
    return join_results(
        docs,
        compute_fingerprints(
            select_keyed_texts(docs), lexicon, KEY_COLUMNS, **options
        ).hint("rebalance"),
    )


def compute_fingerprints(
    texts: DataFrame,
    lexicon: DataFrame,
    by: Sequence[str],
    subset_shares: Sequence[float] = SUBSET_FRACTIONS,
    min_terms: int = 3,
) -> DataFrame:
    """Compute a ``fingerprint`` for each distinct combination of ``text`` and the ``by`` columns.

    A fingerprint has one segment per lexicon subset: the hash of the text's sorted terms in that
    subset, or an empty string if there are none. Identical texts have identical fingerprints. Texts
    with fewer than ``min_terms`` lexicon terms, including null and empty texts, fall back to a
    single hash of all their terms so that unrelated short texts do not match.
    """
    if lexicon.count() <= MAX_BROADCAST_TERMS:
        lexicon = F.broadcast(lexicon)
    tokenized_df = texts.select(*by, _terms().alias("_words"))
    tokenized_df = tokenized_df.withColumn("_whole", F.xxhash64(F.sort_array("_words")))
    matched_terms_df = (
        tokenized_df.select(
            *by, "_whole", F.posexplode_outer("_words").alias("_place", "_word")
        )
        .join(lexicon.toDF("_term"), F.xxhash64("_word") == F.col("_term"), "left")
        # Always keep each text's first row so that texts with no lexicon terms are not dropped.
        .filter(F.col("_term").isNotNull() | (F.coalesce("_place", F.lit(0)) == 0))
        .groupBy(*by, "_whole")
        .agg(F.sort_array(F.collect_set("_term")).alias("_terms"))
    )
    terms = F.when(F.size("_terms") >= min_terms, F.col("_terms")).otherwise(
        F.array("_whole")
    )
    thresholds = F.array(
        *(F.lit(math.ceil(fraction * 2**64) - 2**63 - 1) for fraction in subset_shares)
    )

    def sample_terms(threshold: Column, subset_index: Column) -> Column:
        return F.filter(
            "_terms", lambda term: F.xxhash64(term, subset_index) <= threshold
        )

    def hash_subset(subset_terms: Column) -> Column:
        hex_digest = F.lower(
            F.lpad(F.hex(F.shiftrightunsigned(F.xxhash64(subset_terms), 32)), 8, "0")
        )
        return F.when(F.size(subset_terms) > 0, hex_digest).otherwise("")

    fingerprint = F.array_join(
        F.transform(F.transform(thresholds, sample_terms), hash_subset), "-"
    )
    return matched_terms_df.withColumn("_terms", terms).select(
        *by, fingerprint.alias("fingerprint")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching segments, ignoring those empty in both fingerprints."""
    matches = F.zip_with(
        F.split(left, "-"),
        F.split(right, "-"),
        lambda a, b: F.when((a != "") | (b != ""), a == b),
    )
    num_matches = F.size(F.filter(matches, lambda is_match: is_match))
    return F.coalesce(
        F.try_divide(num_matches, F.size(F.array_compact(matches))), F.lit(1.0)
    )


def _terms() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
