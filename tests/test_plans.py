"""Tests for the physical plan and shuffle properties that keep jobs fast on large tables."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from statmarts.analytics.franchises import player_moves
from statmarts.analytics.honours import match_awards_to_seasons
from statmarts.analytics.pitchers import adjusted_era
from statmarts.catalog import get_all_queries
from statmarts.extracts.rows import inductee_batting_lines, named_salaries
from statmarts.maintenance.corrections import (
    career_effects,
    mark_corrected,
    merge_corrections,
    get_latest_corrections,
)
from statmarts.maintenance.restatements import get_latest_records
from statmarts.marts import definitions
from statmarts.marts.standalone import compute_marts
from statmarts.network.partners import find_long_time_teammates
from statmarts.network.reach import (
    compute_inductee_distances,
    compute_player_components,
)
from statmarts.operators import joins, neighbours, relay
from statmarts.quality.duplicates import resolve_canonical_ids
from statmarts.runtime import files
from statmarts.runtime.scratch import Scratch, materialize
from statmarts.schemas import SCHEMAS
from statmarts.sources import read_tables
from statmarts.storage.warehouse import create_scratch_warehouse
from tests import sample_data

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Scale thresholds down so that Spark plans the small test tables as it would large ones.
LARGE_DATA_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}

LAZY_PACKAGES = ("statmarts.analytics", "statmarts.extracts", "statmarts.reports")


@pytest.fixture
def plan(capsys):
    """Return a function that renders a DataFrame's physical plan (the final plan once executed)."""

    def get_plan_text(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_plan_text


@pytest.fixture(scope="module")
def lopsided_source(spark, tmp_path_factory, tiny_source):
    """Write a skewed source of multi-file tables where most rows share a player and team season."""
    source_dir = tmp_path_factory.mktemp("lopsided")
    inductee = next(
        ballot["playerid"]
        for ballot in sample_data.read_rows(tiny_source, "halloffame")
        if (ballot["inducted"], ballot["category"]) == ("Y", "Player")
    )
    hot_key = {
        "playerid": inductee,
        "yearid": 2000,
        "teamid": "HOT",
        "lgid": "HOT",
        "stint": 1,
    }
    for name, df in zip(SCHEMAS, read_tables(spark, tiny_source, *SCHEMAS)):
        if name in ("batting", "pitching", "salaries"):
            filler_cols = {
                column: F.pmod(F.hash("id", F.lit(column)), 999)
                for column in df.columns
            }
            skewed_cols = filler_cols | {
                column: F.lit(value) for column, value in hot_key.items()
            }
            df = df.union(spark.range(20_000).withColumns(skewed_cols).to(df.schema))
        df.write.parquet(str(source_dir / name))
    return str(source_dir)


def test_marts_push_down_year_filter_and_prune_columns(
    spark, tiny_source, settings, plan
):
    with settings({"spark.sql.maxMetadataStringLength": "999"}):
        careers_plan = plan(
            *compute_marts(spark, tiny_source, definitions.CAREER_BATTING)
        )
        leaders_plan = plan(*compute_marts(spark, tiny_source, definitions.HR_LEADERS))
    assert "GreaterThanOrEqual(yearid,1950)" in careers_plan
    assert (
        "struct<playerid:string,yearid:bigint,ab:bigint,h:bigint,hr:bigint>"
        in leaders_plan
    )
    assert "struct<playerid:string,namefirst:string,namelast:string>" in leaders_plan


def test_report_prunes_unused_mart_columns(spark, tiny_source, plan):
    assert "yearid" not in plan(
        get_all_queries()["panel_hr_leaders"](spark, tiny_source)
    )


@pytest.mark.parametrize("mart", definitions.BUILT_IN_MARTS, ids=lambda mart: mart.name)
def test_mart_aggregates_fact_tables_before_shuffle(
    spark, tiny_source, settings, plan, mart
):
    with settings(NO_BROADCAST_CONF):
        stages = re.split(
            r"\bExchange ", plan(*compute_marts(spark, tiny_source, mart))
        )[1:]
    fact_stages = [
        stage for stage in stages if "FileScan" in stage and "namefirst" not in stage
    ]
    last_operators = [stage.splitlines()[1] for stage in fact_stages]
    assert last_operators and all(
        "Aggregate(" in operator for operator in last_operators
    )


@pytest.mark.parametrize("mart", [definitions.HR_LEADERS, definitions.TOP_SALARIES])
def test_leaderboard_applies_limit_before_ranking(spark, tiny_source, plan, mart):
    plan_text = plan(*compute_marts(spark, tiny_source, mart))
    assert plan_text.index("Window") < plan_text.index("TakeOrderedAndProject")
    assert "SinglePartition" not in plan_text


def test_lazy_queries_avoid_python_udfs_and_cartesian_joins(
    spark, worked_source, settings, plan
):
    queries = [
        q for q in get_all_queries().values() if q.__module__.startswith(LAZY_PACKAGES)
    ]
    with settings(NO_BROADCAST_CONF):
        for query in queries:
            plan_text = plan(query(spark, worked_source))
            assert not re.search(
                "Python|Pandas|Arrow|Cartesian|NestedLoop", plan_text
            ), query.__name__


def merged(batting, corrections):
    return mark_corrected(
        batting, materialize(get_latest_corrections(corrections), "winners")
    )


@pytest.mark.parametrize(
    "job, tables",
    [
        (player_moves, ["batting", "teams"]),
        (adjusted_era, ["pitching", "people"]),
        (merged, ["batting", "batting_corrections"]),
        (career_effects, ["batting", "batting_corrections"]),
    ],
    ids=[
        "hot team season",
        "hot league season",
        "hot line key",
        "hot line key in a dry run",
    ],
)
def test_join_on_unaggregated_rows_uses_skew_join_for_hot_key(
    spark, lopsided_source, settings, plan, job, tables
):
    with settings(LARGE_DATA_CONF):
        result_df = job(*read_tables(spark, lopsided_source, *tables))
        result_df.collect()
    assert "skew=true" in plan(result_df)


@pytest.mark.parametrize("query", [inductee_batting_lines, named_salaries])
def test_extracts_use_skew_join_for_hot_player(
    spark, lopsided_source, settings, plan, query
):
    with settings(LARGE_DATA_CONF):
        result_df = query(spark, lopsided_source)
        result_df.collect()
    assert "skew=true" in plan(result_df)


@pytest.fixture
def written(monkeypatch):
    """Record each DataFrame written to Parquet during the test, mapped to its row count."""
    row_counts = {}
    original_write = files.write_parquet

    def spy_write(df, *args):
        row_counts[df] = len(df.collect())
        return original_write(df, *args)

    monkeypatch.setattr(files, "write_parquet", spy_write)
    return row_counts


def test_audit_uses_skew_join_for_hot_player(
    spark, lopsided_source, settings, plan, written
):
    with settings(LARGE_DATA_CONF):
        get_all_queries()["source_quality_audit"](spark, lopsided_source)
    assert any(re.search(r"skew=true\) \[playerid#\d+\]", plan(df)) for df in written)


def test_player_components_use_skew_join_for_hot_player(spark, settings, plan, written):
    batting = spark.range(40_000).selectExpr(
        "if(id % 2 = 0, 'zz', string(id)) AS playerid",
        "'T' AS teamid",
        "id div 2 AS yearid",
    )
    # AQE splits a skewed partition by map task, so disable coalescing to keep several tasks.
    with settings(
        LARGE_DATA_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        compute_player_components(batting)
    assert any(re.search(r"skew=true\) \[playerid#\d+\]", plan(df)) for df in written)


def shuffled_rows(rows):
    """Count the rows an executed DataFrame shuffled, excluding shuffles that populated a cache."""

    def count_shuffle_records(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_shuffle_records(node.plan())
        children = node.children()
        is_shuffle = node_type == "ShuffleExchangeExec"
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return node_records + sum(
            count_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    return count_shuffle_records(rows._jdf.queryExecution().executedPlan())


def test_graph_iteration_over_many_groups_does_not_shuffle_edges(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(relay, "MAX_BROADCAST_GROUPS", 0)
    edges = spark.range(20_000).selectExpr(
        "id div 5 AS member", "id div 500 * 5 + id % 5 AS club"
    )
    values = spark.range(199).selectExpr("id AS club", "id AS value")
    with settings(NO_BROADCAST_CONF), Scratch(spark, "test") as scratch:
        result_df = relay.BipartiteGraph(edges, "member", ["club"], scratch).echo(
            values, total=F.col("value")
        )
        totals = sorted((row.member, row.total) for row in result_df.collect())
    expected = [
        (m, sum(range(199)[m // 100 * 5 :][:5])) for m in range(4000) for _ in range(5)
    ]
    assert totals == expected
    assert shuffled_rows(result_df) < 2_000


def test_teammate_bfs_writes_each_edge_once(table, written):
    chain = [
        {"playerid": f"p{(n + 1) // 2}", "teamid": "T", "yearid": n // 2}
        for n in range(12)
    ]
    unreachable = [
        {"playerid": f"q{n}", "teamid": "U", "yearid": 1} for n in range(500)
    ]
    inductee = {"playerid": "p0", "inducted": "Y", "category": "Player"}
    compute_inductee_distances(
        table("batting", chain + unreachable), table("halloffame", [inductee])
    )
    edge_count, *frontier_sizes, player_count = written.values()
    assert (edge_count, max(frontier_sizes), player_count) == (512, 2, 507)


@pytest.mark.parametrize(
    "limits", [{}, {"max_together": 1}], ids=["no hot keys", "hot keys"]
)
def test_teammate_bfs_iteration_shuffles_only_reached_rows(
    table, settings, written, limits
):
    chain = [
        {"playerid": f"p{(n + 1) // 2}", "teamid": "T", "yearid": n // 2}
        for n in range(6)
    ]
    unreachable = [
        {"playerid": f"q{n}", "teamid": "U", "yearid": n} for n in range(500)
    ]
    inductee = table(
        "halloffame", [{"playerid": "p0", "inducted": "Y", "category": "Player"}]
    )
    with settings(NO_BROADCAST_CONF):
        result_df = compute_inductee_distances(
            table("batting", chain + unreachable), inductee, **limits
        )
    assert sorted(result_df.dropna().collect()) == [
        (f"p{n}", n, "p0") for n in range(4)
    ]
    assert result_df.count() == 504
    iteration_dfs = list(written)[-9:-1]
    assert max(map(shuffled_rows, iteration_dfs)) < 50


def test_exact_duplicate_people_are_not_expanded_into_pairs(table, written):
    person = {"namefirst": "No", "birthyear": 1900, "birthmonth": 1, "birthday": 1}
    names = ["Name", "Nome"] * 1500
    people = [
        person | {"playerid": f"p{n:04}", "namelast": name}
        for n, name in enumerate(names)
    ]
    id_mappings = resolve_canonical_ids(table("people", people)).collect()
    assert [row.canonical_id for row in id_mappings] == ["p0000"] * 2999
    assert sum(written.values()) < 2 * len(people) + 10


def test_outlier_does_not_increase_initial_search_radius(spark, monkeypatch):
    radii, original_within = [], neighbours._within

    def spy_within(query_points, candidates, key, axes, radius, k):
        radii.append(radius)
        return original_within(query_points, candidates, key, axes, radius, k)

    monkeypatch.setattr(neighbours, "_within", spy_within)
    points = spark.range(401).selectExpr(
        "id", "if(id = 400, 999, id % 20) x", "id div 20 y"
    )
    assert (
        neighbours.find_nearest_neighbours(points, "id", ["x", "y"], 3).count()
        == 3 * 401
    )
    assert radii[0] == 1


def test_refresh_and_stat_cards_aggregate_batting_once(
    spark, tiny_source, plan, written
):
    def count_batting_scans(plan_text):
        return len(re.findall(r"FileScan parquet \[[^\]]*\bab#", plan_text))

    assert (
        count_batting_scans(
            plan(get_all_queries()["panel_stat_cards"](spark, tiny_source))
        )
        == 1
    )
    get_all_queries()["build_marts"](spark, tiny_source)
    staging_and_aggregation_scans = sum(count_batting_scans(plan(df)) for df in written)
    assert staging_and_aggregation_scans == 2


def test_hof_mart_filters_to_inductees_before_aggregating(
    spark, tiny_source, settings, plan
):
    with settings(NO_BROADCAST_CONF):
        plan_text = plan(*compute_marts(spark, tiny_source, definitions.HOF_BATTERS))
    assert re.search(r"partial_sum\(ab.*\n.*BroadcastHashJoin.*LeftSemi", plan_text)


def test_award_winner_rows_are_aggregated_before_shuffle(
    spark, tiny_source, settings, plan
):
    with settings(NO_BROADCAST_CONF):
        plan_text = plan(
            match_awards_to_seasons(
                *read_tables(spark, tiny_source, "awardsplayers", "batting")
            )
        )
    (batting_stage,) = [
        stage
        for stage in plan_text.split("Exchange ")
        if re.search(r"Scan.*ab#", stage)
    ]
    assert "partial_sum" in batting_stage


def test_column_profile_shuffles_values_once_without_sorting(
    spark, worked_source, plan
):
    plan_text = plan(get_all_queries()["source_column_profile"](spark, worked_source))
    assert len(re.findall(r"Exchange hashpartitioning\(.*text#", plan_text)) == 1
    assert "Sort" not in plan_text


@pytest.fixture
def shuffled_by_a_merge(spark, table, settings, written):
    """Return a function that upserts 10 of 2,000 staged rows and counts the rows shuffled."""

    def run_merge(by_year):
        base_row = {"teamid": "T", "stint": 1, "hr": 1}
        rows = [base_row | {"playerid": f"p{n}", "yearid": n % 3} for n in range(2000)]
        change = {"issued_at": datetime(2020, 1, 1), "op": "upsert", "hr": 2}
        corrections = [rows[n] | change | {"change_id": n} for n in range(10)]
        warehouse = create_scratch_warehouse(spark, by_year)
        warehouse.append("batting", table("batting", rows))
        written.clear()
        with settings(NO_BROADCAST_CONF):
            merge_corrections(warehouse, table("batting_corrections", corrections))
        assert warehouse.read("batting").agg(F.count("*"), F.sum("hr")).first() == (
            2000,
            2010,
        )
        return sum(map(shuffled_rows, written))

    return run_merge


def test_merge_does_not_shuffle_unchanged_rows(shuffled_by_a_merge):
    assert shuffled_by_a_merge(by_year=False) < 200


def test_partitioned_merge_shuffles_unchanged_rows_at_most_once(shuffled_by_a_merge):
    assert shuffled_by_a_merge(by_year=True) < 2000 + 200


def test_partitioned_merge_does_not_shuffle_unchanged_rows(shuffled_by_a_merge):
    assert shuffled_by_a_merge(by_year=True) < 200


def test_merge_stays_below_concurrent_writer_limit_to_avoid_sort(spark, table, written):
    base_row = {"teamid": "T", "stint": 1}
    rows = [base_row | {"playerid": p, "yearid": y} for p in "abc" for y in range(80)]
    change = {"issued_at": datetime(2020, 1, 1), "op": "delete"}
    corrections = [row | change | {"change_id": n} for n, row in enumerate(rows[:80])]
    warehouse = create_scratch_warehouse(spark, by_year=True)
    original_conf = spark.conf.getAll
    warehouse.append("batting", table("batting", rows))
    merge_corrections(warehouse, table("batting_corrections", corrections))
    (copied_df,) = [df for df, count in written.items() if count == 160]
    task_id = F.regexp_extract("_file", r"/part-(\d+)", 1)
    years_per_task = (
        warehouse.read_with_files("batting")
        .groupBy(task_id)
        .agg(F.count_distinct("yearid"))
    )
    max_years = max(years for _, years in years_per_task.collect())
    max_writers = copied_df.sparkSession.conf.get(
        "spark.sql.maxConcurrentOutputFileWriters"
    )
    assert max_years < int(max_writers)
    assert spark.conf.getAll == original_conf


def test_deduplication_shuffles_only_rows_with_duplicate_keys(table):
    rows = [
        {"playerid": f"p{n}", "yearid": 1, "teamid": "T", "stint": 1}
        for n in range(2000)
    ]
    latest_df = get_latest_records(
        table("batting", rows + [row | {"hr": 3} for row in rows[:10]])
    )
    actual = sorted((row.versions, row.hr) for row in latest_df.collect())
    assert actual == [(1, None)] * 1990 + [(2, 3)] * 10
    assert shuffled_rows(latest_df) < 100


def test_teammate_join_uses_numeric_keys_and_bounded_partitions(
    table, plan, written, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1)
    rows = [
        {"playerid": p, "teamid": f"T{y // 2}", "yearid": y}
        for p in "ab"
        for y in range(6)
    ]
    assert find_long_time_teammates(table("batting", rows[:-1])).collect() == [
        ("a", "b", 5, 3, 0, 4)
    ]
    exchange_pattern = (
        r"Exchange hashpartitioning\(roster#.*, (\d+)\), REPARTITION.*\n(.*)"
    )
    ((num_partitions, columns),) = re.findall(exchange_pattern, plan(list(written)[-1]))
    assert num_partitions == "11" and not re.search("seasons|teamid", columns)


def test_players_without_awards_are_filtered_before_aggregation(table, settings):
    rows = [{"playerid": f"p{n}", "yearid": 2000, "ab": n} for n in range(2000)]
    awards = [{"playerid": "p7", "awardid": "Cup", "yearid": 2001}]
    with settings(NO_BROADCAST_CONF):
        result_df = match_awards_to_seasons(
            table("awardsplayers", awards), table("batting", rows)
        )
        assert result_df.collect() == [("p7", "Cup", 2001, 1, 2000, 7, None, None)]
    assert shuffled_rows(result_df) < 100
