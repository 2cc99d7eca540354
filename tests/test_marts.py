"""Tests for marts and reports, using hand-calculated results and property-based invariants."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statmarts.catalog import get_all_queries
from statmarts.marts.batting import career_batting
from statmarts.marts.definitions import HOF_BATTERS, TEAM_WINS_BY_DECADE
from statmarts.marts.salaries import top_salaries
from statmarts.marts.standalone import compute_marts
from statmarts.reports.panels import hof_points, get_top_franchises
from tests.comparing import assert_same_rows, rows_of

EXPECTED_ORDERED_ROWS = {
    "mart_career_batting": [
        (
            "a1",
            "Ann Able",
            1950,
            1951,
            2,
            290,
            1000,
            300,
            40,
            140,
            100,
            70,
            40,
            8,
            6,
            0.3,
            0.364,
            0.476,
        ),
        (
            "e1",
            "Ann Able",
            1990,
            1990,
            1,
            160,
            2000,
            575,
            0,
            30,
            0,
            None,
            0,
            0,
            None,
            0.288,
            0.288,
            0.288,
        ),
    ],
    "mart_hr_leaders": [
        (1, "Ann Able", 60, 0.286, 3),
        (2, "Bo Baker Jr.", 60, 0.25, 1),
        (3, "Ann Able", 0, 0.288, 1),
        (4, None, None, 0.25, 1),
    ],
    "mart_salary_by_year": [
        (1985, 1, 575000.0, 500000.0, 650000.0, 0.58),
        (1994, 3, 1325000.0, 650000.0, 2000000.0, 1.33),
    ],
    "mart_top_salaries": [
        (1, "Ann Able", "T2", 1985, 650000.0, 0.65),
        (2, "Bo Baker Jr.", "T1", 1994, 650000.0, 0.65),
        (3, "Ann Able", "T1", 1985, 500000.0, 0.5),
        (4, None, "T2", 1994, None, None),
    ],
    "mart_team_wins_by_decade": [
        (1960, "New B", "BBB", 0, 0, 1, None, 0),
        (1950, "New A", "AAA", 160, 148, 2, 0.519, 1),
        (1950, "Old B", "BBB", 160, 40, 1, 0.8, 1),
        (1940, "Old A", "AAA", 80, 74, 1, 0.519, 0),
    ],
    "mart_hof_batters": [
        ("Di Dunn", 1990, "Player", 180, 400, 200, 0.401, 1),
        ("Ann Able", 1961, "Player", 60, 400, 190, 0.286, 3),
        (None, 1985, "Player", None, 125, None, 0.25, 1),
    ],
    "mart_career_pitching": [
        ("e1", "Ann Able", 1950, 1950, 1, 30, 2, 50, 9, 3002, 1000.7, 900, 50, 5, 1.8),
        (
            "b1",
            "Bo Baker Jr.",
            1930,
            1930,
            1,
            15,
            5,
            35,
            2,
            3001,
            1000.3,
            400,
            100,
            None,
            2.5,
        ),
        (
            "a1",
            "Ann Able",
            1920,
            1920,
            1,
            20,
            10,
            40,
            1,
            3000,
            1000.0,
            500,
            200,
            30,
            3.0,
        ),
    ],
    "summary_top_hr": [
        (1, "Ann Able", 60),
        (2, "Bo Baker Jr.", 60),
        (3, "Ann Able", 0),
        (4, None, None),
    ],
    "summary_salary_years": [(1985, 0.58, "$0.58M")],
    "panel_era_leaders": [
        (1, "a1", "Ann Able", 3.0, "> 3.00"),
        (2, "b1", "Bo Baker Jr.", 2.5, "2.50 – 3.00"),
        (3, "e1", "Ann Able", 1.8, "< 2.50"),
    ],
    "top_franchises": [(1, "AAA", 160), (2, "BBB", 160)],
    "panel_stat_cards": [("2", "Ann Able", "$1.33M", "3", "Ann Able", "1985 – 1994")],
    "dataset_coverage": [(1919, 2000, 9, 5)],
}

PEOPLE = [
    {"playerid": player_id, "namefirst": player_id, "namelast": "X"}
    for player_id in "abcd"
]
PLAYER_ID_STRATEGY = st.sampled_from([*"abcdz", None])
YEAR_STRATEGY = st.sampled_from([1949, 1950, 1951, None])


@pytest.mark.parametrize("name", EXPECTED_ORDERED_ROWS)
def test_query_returns_expected_rows_in_order(spark, worked_source, name):
    assert (
        rows_of(get_all_queries()[name](spark, worked_source))
        == EXPECTED_ORDERED_ROWS[name]
    )


def test_thresholds_are_configurable(spark, worked_source):
    inductees_df, decades_df = compute_marts(
        spark, worked_source, HOF_BATTERS, TEAM_WINS_BY_DECADE
    )
    assert_same_rows(
        hof_points(inductees_df, label_from=100).select("label"), [("Dunn",), (None,)]
    )
    assert rows_of(get_top_franchises(decades_df, since=1940, n=1)) == [
        (1, "AAA", 240, "New A")
    ]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            PLAYER_ID_STRATEGY, YEAR_STRATEGY, st.integers(0, 600), st.integers(0, 200)
        ),
        min_size=5,
    )
)
def test_career_totals_are_invariant_to_row_splitting(table, rows):
    original_rows = [
        {"playerid": p, "yearid": y, "ab": ab, "h": h} for p, y, ab, h in rows
    ]
    split_rows = [row | {"ab": 1, "h": None} for row in original_rows]
    split_rows += [row | {"ab": row["ab"] - 1} for row in reversed(original_rows)]
    people_df = table("people", PEOPLE)
    assert_same_rows(
        career_batting(
            table("batting", split_rows).repartition(3), people_df, min_at_bats=1
        ),
        career_batting(table("batting", original_rows), people_df, min_at_bats=1),
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(PLAYER_ID_STRATEGY, st.sampled_from([1.0, 2.0, 3.0, None])),
        min_size=6,
    )
)
def test_prefiltering_players_preserves_top_salaries(table, rows):
    salaries_df = table(
        "salaries",
        [{"playerid": player_id, "salary": salary} for player_id, salary in rows],
    )
    matched_rows = [
        (f"{player_id} X", salary)
        for player_id, salary in rows
        if player_id not in ("z", None)
    ]
    expected = sorted(matched_rows, key=lambda row: (-(row[1] or 0), row[0]))[:2]
    actual_df = top_salaries(salaries_df, table("people", PEOPLE), n=2)
    assert rows_of(actual_df.select("player_name", "salary")) == expected
