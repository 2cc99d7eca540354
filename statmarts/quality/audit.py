"""Row-level validation rules for the source tables. Rows that violate them are quarantined."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmarts.functions.predicates import all_not_null
from statmarts.operators.counting import union_with_table_name
from statmarts.operators.joins import union_by_name
from statmarts.runtime.scratch import Scratch
from statmarts.runtime.session import run_concurrently
from statmarts.schemas import STINT_KEY, TEAM_SEASON_KEY, quoted
from statmarts.storage.warehouse import QUARANTINE, Warehouse

OFFENDING_ROWS_TABLE = "offending_rows"

# Expected primary key of each audited table.
TABLE_KEYS = {
    "batting": STINT_KEY,
    "pitching": STINT_KEY,
    "salaries": ["playerid", "yearid", "teamid"],
    "teams": TEAM_SEASON_KEY,
    "halloffame": ["playerid", "yearid", "votedby"],
    "awardsplayers": ["playerid", "yearid", "awardid", "lgid"],
}

# Count columns where sources are known to use -1 as a sentinel for "unknown".
NON_NEGATIVE_COLUMNS = {
    "batting": ["ab", "h", "hr", "so"],
    "pitching": ["ipouts", "er", "so"],
}

_DUPLICATE_KEY_RULE = "repeated_key"


def audit(tables: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Quarantine invalid rows and report ``violations`` and ``row_count`` per table and rule.

    ``tables`` must contain ``people`` and the audited tables. All rows with a duplicate key are
    quarantined, since the correct one is unknown, but only those after the first are violations.
    """
    with Scratch(warehouse.spark, "audit") as scratch:
        # Computed from key columns only. As long as these are small, full rows are never shuffled.
        invalid_keys = [
            _find_orphan_ids(tables),
            *(_find_duplicate_keys(tables, name) for name in TABLE_KEYS),
        ]
        orphan_ids, *duplicate_key_dfs = run_concurrently(
            warehouse.spark, scratch.save, invalid_keys
        )
        violations_by_table = {
            name: _find_violations(name, tables[name], duplicate_keys, orphan_ids)
            for name, duplicate_keys in zip(TABLE_KEYS, duplicate_key_dfs)
        }
        warehouse.write(
            OFFENDING_ROWS_TABLE, union_with_table_name(violations_by_table), QUARANTINE
        )
    warehouse.publish()

    duplicate_key_count = F.count_distinct(
        F.when(F.col("rule") == _DUPLICATE_KEY_RULE, F.col("row_key"))
    )
    violation_counts = (
        warehouse.read(OFFENDING_ROWS_TABLE)
        .groupBy("table_name", "rule")
        .agg((F.count("*") - duplicate_key_count).alias("violations"))
    )
    row_counts = {
        name: tables[name]
        .agg(F.count("*").alias("row_count"))
        .withColumn("rule", F.explode(F.lit(list(_build_rule_conditions(name)))))
        for name in TABLE_KEYS
    }
    return (
        union_with_table_name(row_counts)
        .join(
            F.broadcast(violation_counts), ["table_name", "rule"], "left"
        )  # One row per rule.
        .fillna(0, "violations")
        .select("table_name", "rule", "violations", "row_count")
    )


def _find_orphan_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the player IDs referenced by an audited table but missing from ``people``."""
    referencing_dfs = [
        tables[name] for name, key in TABLE_KEYS.items() if "playerid" in key
    ]
    referenced_ids = union_by_name(*(df.select("playerid") for df in referencing_dfs))
    return referenced_ids.distinct().join(tables["people"], "playerid", "left_anti")


def _find_duplicate_keys(tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    key_counts = tables[table].groupBy(*TABLE_KEYS[table]).count()
    return key_counts.filter(F.col("count") > 1).drop("count")


def _find_violations(
    table: str, df: DataFrame, duplicate_keys: DataFrame, orphan_ids: DataFrame
) -> DataFrame:
    """Return one row per input row and violated ``rule``, with JSON ``row_key`` and ``record``."""
    key = TABLE_KEYS[table]
    flagged_df = df.join(
        duplicate_keys.withColumn("_is_repeated", F.lit(True)), key, "left"
    )
    if "playerid" in key:
        flagged_df = flagged_df.join(
            orphan_ids.withColumn("_is_stranger", F.lit(True)), "playerid", "left"
        )
    rules = _build_rule_conditions(table)
    violated_rules = F.array_compact(
        F.array(*(F.when(condition, rule) for rule, condition in rules.items()))
    )
    return flagged_df.filter(F.greatest(*rules.values())).select(
        F.explode(violated_rules).alias("rule"),
        _as_json(key).alias("row_key"),
        _as_json(df.columns).alias("record"),
    )


def _build_rule_conditions(table: str) -> dict[str, Column]:
    """Map each rule that applies to the table to a condition that is true for violating rows."""
    rules = {
        "null_key": ~all_not_null(TABLE_KEYS[table]),
        _DUPLICATE_KEY_RULE: F.col("_is_repeated"),
    }
    if "playerid" in TABLE_KEYS[table]:
        rules["unknown_player"] = F.col("_is_stranger")
    if table in NON_NEGATIVE_COLUMNS:
        rules["negative_value"] = F.least(*NON_NEGATIVE_COLUMNS[table]) < 0
    if table == "batting":
        rules["hits_over_at_bats"] = F.col("h") > F.col("ab")
    return rules


def _as_json(columns: list[str]) -> Column:
    return F.to_json(F.struct(*map(quoted, columns)), {"ignoreNullFields": "false"})
