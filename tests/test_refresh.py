"""Tests for the warehouse refresh, its retry behaviour and the dashboard job."""

from pathlib import Path

import pytest

from statmarts.errors import InvalidMartError, InvalidSourceError, MissingTableError
from statmarts.marts.definitions import (
    BUILT_IN_MARTS,
    HR_LEADERS,
    SALARY_BY_YEAR,
    FunctionMart,
)
from statmarts.plans.custom_marts import SqlMart
from statmarts.plans.dashboard import DATASETS, refresh_dashboard
from statmarts.plans.refresh import (
    resolve_build_order,
    rebuild,
    rebuild_marts,
    refresh,
    find_stale_exports,
)
from statmarts.plans.registry import (
    register_mart,
    load_registered_marts,
    unregister_mart,
)
from statmarts.plans.staging import stage
from statmarts.schemas import SCHEMAS
from statmarts.sources import open_source
from statmarts.storage.warehouse import MART, Warehouse
from tests import sample_data
from tests.comparing import assert_same_rows, rows_of


def read_file_contents(directory: Path) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in directory.rglob("*") if file.is_file()}


def read_export_text(directory: Path) -> str:
    return "".join(part.read_text() for part in sorted(directory.glob("part-*")))


def outage():
    raise ConnectionError("made-up outage")


def test_staging_loads_all_tables_and_drops_those_removed_from_source(
    spark, tmp_path, worked_source
):
    extended_source = sample_data.write_parquet_source(tmp_path / "wider", {})
    root = str(tmp_path / "warehouse")
    Path(extended_source, "parks.csv").write_text("Park\nOld Field\n")
    stage(open_source(spark, extended_source), Warehouse(spark, root))
    assert rows_of(Warehouse(spark, root).read("parks")) == [("Old Field",)]
    stage(open_source(spark, worked_source), Warehouse(spark, root))
    assert Warehouse(spark, root).table_names() == sorted(SCHEMAS)
    assert Warehouse(spark, root).read("batting").count() == 9


@pytest.mark.parametrize("tables", ["awkward_source", "empty_source"])
def test_staging_partitioned_by_year_preserves_rows_and_schema(
    spark, tmp_path, request, tables
):
    source = open_source(spark, request.getfixturevalue(tables))
    stage(source, Warehouse(spark, str(tmp_path), by_year=True), ["batting", "people"])
    warehouse = Warehouse(spark, str(tmp_path))
    for name in ("batting", "people"):
        assert warehouse.read(name).dtypes == source.read(name).dtypes
        assert_same_rows(warehouse.read(name), source.read(name))
    year_count = source.read("batting").select("yearid").distinct().count()
    assert len(list(tmp_path.glob("batting/*/yearid=*/part-*"))) == year_count


def test_staging_rejects_source_with_missing_tables(spark, tmp_path):
    (tmp_path / "people.csv").write_text("playerID\na1\n")
    with pytest.raises(MissingTableError, match="batting, .*awardsplayers"):
        stage(
            open_source(spark, str(tmp_path)),
            Warehouse(spark, str(tmp_path / "warehouse")),
        )


def test_staging_rejects_duplicate_player_id_and_publishes_nothing(spark, tmp_path):
    source = sample_data.write_parquet_source(
        tmp_path / "source", {"people": [{"playerid": "a1"}] * 2}
    )
    root = str(tmp_path / "warehouse")
    with pytest.raises(InvalidSourceError, match="'a1'"):
        stage(open_source(spark, source), Warehouse(spark, root))
    assert Warehouse(spark, root).table_names() == []


@pytest.mark.parametrize("run_id", [None, "2020-01-07"])
def test_failed_refresh_publishes_nothing_and_can_be_retried(
    spark, tmp_path, empty_source, worked_source, run_id
):
    root = tmp_path / "warehouse"
    export_dir = tmp_path / "exports"

    def run_refresh(source, marts, run_id):
        warehouse = Warehouse(spark, str(root), run_id)
        tables = ["batting", "people", "salaries"]
        refresh(open_source(spark, source), warehouse, str(export_dir), marts, tables)

    run_refresh(empty_source, [HR_LEADERS, SALARY_BY_YEAR], "2020-01")
    exports_before = read_file_contents(export_dir)
    with pytest.raises(ConnectionError, match="stopped at broken"):
        run_refresh(
            worked_source, [HR_LEADERS, FunctionMart("broken", outage, ())], run_id
        )
    assert Warehouse(spark, str(root)).read(HR_LEADERS.name).isEmpty()
    assert Warehouse(spark, str(root)).read("batting").isEmpty()
    assert read_file_contents(export_dir) == exports_before

    run_refresh(worked_source, [HR_LEADERS, SALARY_BY_YEAR], run_id)
    assert Warehouse(spark, str(root)).read(HR_LEADERS.name).count() == 4
    assert read_export_text(export_dir / HR_LEADERS.name) == (
        "rank,player_name,career_hr,batting_avg,seasons\n"
        "1,Ann Able,60,0.286,3\n2,Bo Baker Jr.,60,0.25,1\n3,Ann Able,0,0.288,1\n4,,,0.25,1\n"
    )
    assert read_export_text(export_dir / "summary_salary_years").endswith(
        "\n1985,0.58,$0.58M\n"
    )
    assert len(list((root / HR_LEADERS.name).iterdir())) == (2 if run_id else 3)


@pytest.fixture
def attempt(spark, tmp_path):
    """Return a function that rebuilds under a fixed run ID and returns the warehouse.

    If `home_runs` is given, the single-player source is rewritten first.
    """

    def run_rebuild(home_runs=None, people_count=1, marts=()):
        root = str(tmp_path / "warehouse")
        if home_runs:
            row = {"playerid": "a1", "yearid": 2000, "ab": 500, "hr": home_runs}
            tables = {"people": [row] * people_count, "batting": [row]}
            sample_data.write_parquet_source(tmp_path / "source", tables)
        source = open_source(spark, str(tmp_path / "source"))
        rebuild(
            source,
            Warehouse(spark, root, "same"),
            [HR_LEADERS, *marts],
            HR_LEADERS.reads,
        )
        return Warehouse(spark, root)

    return run_rebuild


def test_retry_picks_up_fixed_source_and_later_updates(attempt):
    with pytest.raises(InvalidSourceError):
        attempt(home_runs=50, people_count=2)
    assert attempt(home_runs=100).read(HR_LEADERS.name).first().career_hr == 100
    assert attempt(home_runs=200).read(HR_LEADERS.name).first().career_hr == 200


def test_retry_picks_up_changed_mart_and_does_not_reuse_published_tables(attempt):
    failing_marts = [
        SqlMart("own", "SELECT 1 AS old"),
        FunctionMart("broken", lambda _: 1 / 0, ["own"]),
    ]
    with pytest.raises(ZeroDivisionError):
        attempt(home_runs=100, marts=failing_marts)
    published = attempt(marts=[SqlMart("own", "SELECT 2 AS new")])
    assert rows_of(published.read("own")) == [(2,)]
    assert attempt().folders("batting") != published.folders("batting")


def test_registered_mart_is_built_on_every_run_until_unregistered(
    spark, tmp_path, worked_source, empty_source
):
    export_dir = tmp_path / "exports"

    def open_warehouse():
        return Warehouse(spark, str(tmp_path / "warehouse"))

    def refresh_and_read_export(source):
        refresh(
            open_source(spark, source),
            open_warehouse(),
            str(export_dir),
            [HR_LEADERS],
            HR_LEADERS.reads,
        )
        return read_export_text(export_dir / "own")

    register_mart(
        open_warehouse(),
        SqlMart("own", "SELECT count(*) AS leaders FROM mart_hr_leaders"),
    )
    assert refresh_and_read_export(empty_source) == "leaders\n0\n"
    assert refresh_and_read_export(worked_source) == "leaders\n4\n"

    register_mart(
        open_warehouse(), SqlMart("own", "SELECT sum(career_hr) FROM mart_hr_leaders")
    )
    rebuild_marts(open_warehouse(), [HR_LEADERS])
    assert rows_of(open_warehouse().read("own")) == [(120,)]

    unregister_mart(open_warehouse(), "own")
    rebuild_marts(open_warehouse(), [HR_LEADERS])
    assert open_warehouse().table_names(MART) == [
        HR_LEADERS.name
    ] and not load_registered_marts(open_warehouse())
    assert find_stale_exports(open_warehouse(), str(export_dir)) == [
        f"file:{export_dir}/own"
    ]


def test_marts_are_built_in_listed_order_after_their_dependencies():
    last = SqlMart("last", "SELECT * FROM Middle -- not mart_career_pitching")
    middle = SqlMart("middle", "SELECT 'last' AS word FROM mart_hr_leaders")
    build_groups = resolve_build_order([last, middle, *BUILT_IN_MARTS])
    assert build_groups == [
        [*BUILT_IN_MARTS[:2]],
        [middle],
        [last, *BUILT_IN_MARTS[2:]],
    ]
    with pytest.raises(InvalidMartError, match="wait for each other"):
        resolve_build_order([last, SqlMart("middle", "SELECT * FROM last")])


def test_rebuild_stores_marts_and_logs_row_counts_in_order(
    spark, tmp_path, worked_source, caplog
):
    custom_mart = SqlMart(
        "sluggers", "SELECT * FROM mart_hof_batters WHERE career_hr > 100"
    )
    with caplog.at_level("INFO", "statmarts"):
        source = open_source(spark, worked_source)
        rebuild(source, Warehouse(spark, str(tmp_path)), [*BUILT_IN_MARTS, custom_mart])
    marts = [
        table
        for table in Warehouse(spark, str(tmp_path)).tables()
        if table.layer == MART
    ]
    assert [mart.name for mart in marts] == [
        mart.name for mart in [*BUILT_IN_MARTS, custom_mart]
    ]
    assert [mart.row_count for mart in marts] == [2, 4, 2, 4, 4, 3, 3, 1]
    assert caplog.messages[-8:] == [
        f"stored {mart.name}: {mart.row_count} rows" for mart in marts
    ]


def test_dashboard_overwrites_its_output_without_modifying_warehouse(
    spark, tmp_path, worked_source
):
    root = tmp_path / "warehouse"
    output_dir = tmp_path / "dashboard"
    source = open_source(spark, worked_source)
    rebuild(source, Warehouse(spark, str(root)), [HR_LEADERS])
    with pytest.raises(MissingTableError, match="mart_career_batting"):
        refresh_dashboard(Warehouse(spark, str(root)), str(output_dir))
    assert not output_dir.exists()

    rebuild(source, Warehouse(spark, str(root)))
    warehouse_before = read_file_contents(root)
    for _ in range(2):
        refresh_dashboard(Warehouse(spark, str(root)), str(output_dir))
    assert sorted(directory.name for directory in output_dir.iterdir()) == sorted(
        DATASETS
    )
    assert rows_of(spark.read.parquet(str(output_dir / "dataset_coverage"))) == [
        (1919, 2000, 9, 5)
    ]
    assert read_file_contents(root) == warehouse_before
