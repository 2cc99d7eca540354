"""Entity resolution for people who are registered under more than one ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.functions.predicates import all_not_null
from statmarts.operators.components import connected_components
from statmarts.operators.joins import skew_join_aggregate, union_by_name
from statmarts.operators.pairs import salted_join, find_one_edit_pairs
from statmarts.runtime.scratch import Scratch, materialize

_BIRTH_DATE_COLUMNS = ["birthyear", "birthmonth", "birthday"]
_BLOCKING_KEY = [*_BIRTH_DATE_COLUMNS, "first"]
_MATCH_KEY = [*_BLOCKING_KEY, "last"]


def find_probable_duplicates(people: DataFrame) -> DataFrame:
    """Return ID pairs with the same birth date and first name, and last names within one edit.

    Names are lowercased and trimmed before comparison; null or empty names never match.
    Distinct spellings are matched first and IDs joined afterwards, so the cost scales with the
    number of matching pairs even when many people share a birth date and first name.
    """
    candidates = _find_duplicate_candidates(people)
    spelling_counts = materialize(candidates.groupBy(*_MATCH_KEY).count(), "spellings")
    name_pairs = union_by_name(
        spelling_counts.filter(F.col("count") > 1).select(
            *_MATCH_KEY, F.col("last").alias("last_b")
        ),
        find_one_edit_pairs(spelling_counts, _BLOCKING_KEY, "last").withColumnRenamed(
            "last_a", "last"
        ),
    )
    matches = name_pairs.join(spelling_counts, _MATCH_KEY).join(
        candidates.withColumnsRenamed({"playerid": "other", "last": "last_b"}),
        [*_BLOCKING_KEY, "last_b"],
    )
    names_differ = F.col("last") != F.col("last_b")
    return (
        salted_join(
            candidates.join(spelling_counts, _MATCH_KEY),
            matches,
            _MATCH_KEY,
            "count",
            "playerid",
        )
        .filter(names_differ | (F.col("playerid") < F.col("other")))
        .select(
            F.least("playerid", "other").alias("playerid_a"),
            F.greatest("playerid", "other").alias("playerid_b"),
            names_differ.cast("long").alias("name_distance"),
        )
    )


def resolve_canonical_ids(people: DataFrame) -> DataFrame:
    """Map each duplicate ``playerid`` to its ``canonical_id`` so that each person has one career.

    Probable duplicates are clustered into connected components, and each keeps its lowest ID. Only
    the lowest ID of each spelling becomes a graph node, so exact matches are never paired.
    """
    candidates = _find_duplicate_candidates(people)
    with Scratch(people.sparkSession, "identities") as scratch:
        nodes = scratch.save(
            candidates.groupBy(*_MATCH_KEY).agg(F.min("playerid").alias("node"))
        )
        edges = find_one_edit_pairs(nodes, _BLOCKING_KEY, "last")
        for side in ("last_a", "last_b"):
            edges = edges.join(
                nodes.toDF(*_BLOCKING_KEY, side, f"{side}_head"), [*_BLOCKING_KEY, side]
            )
        components = connected_components(
            edges.select("last_a_head", "last_b_head"), scratch
        )
        canonical_id = F.coalesce("component", "node")
        id_mapping = candidates.join(nodes.join(components, "node", "left"), _MATCH_KEY)
        id_mapping = id_mapping.filter(F.col("playerid") != canonical_id)
        return materialize(
            id_mapping.select("playerid", canonical_id.alias("canonical_id")), "ids"
        )


def _find_duplicate_candidates(people: DataFrame) -> DataFrame:
    """Return people who share a birth date and first name with another, with normalized names."""
    normalized_names = {
        "first": F.lower(F.trim("namefirst")),
        "last": F.lower(F.trim("namelast")),
    }
    normalized_df = (
        people.filter(all_not_null(_BIRTH_DATE_COLUMNS))
        .filter((F.trim("namefirst") != "") & (F.trim("namelast") != ""))
        .withColumns(normalized_names)
        .select("playerid", *_MATCH_KEY)
    )
    shared_blocks = (
        normalized_df.groupBy(*_BLOCKING_KEY).count().filter(F.col("count") > 1)
    )
    return materialize(
        skew_join_aggregate(normalized_df, shared_blocks, _BLOCKING_KEY, "left_semi"),
        "namesakes",
    )
