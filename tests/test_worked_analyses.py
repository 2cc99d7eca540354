"""Tests for analyses on small synthetic inputs, with hand-computed results for ties and gaps."""

from datetime import datetime

import pytest

from statmarts.catalog import get_all_queries
from tests import sample_data
from tests.comparing import assert_same_rows

PEOPLE = (
    "playerid namefirst namelast",
    ("a", "Al", "Ash"),
    ("b", "Bo", "Bay"),
    ("c",),
    ("d",),
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on tables given as column names followed by rows."""

    def run_query(query_name, **tables):
        records = {
            name: [dict(zip(columns.split(), row)) for row in rows]
            for name, (columns, *rows) in ({"people": PEOPLE} | tables).items()
        }
        return get_all_queries()[query_name](
            spark, sample_data.write_parquet_source(tmp_path, records)
        )

    return run_query


def test_funnel_assigns_each_row_its_first_matching_outcome(run):
    rows = [
        ("a", 1950, 999),
        ("a", 1951, 1),
        ("a", 1949, 9),
        ("b", 1950, 999),
        ("b", 1949, 9),
    ]
    invalid_rows = [(None, None, 1), (None, 1950, 1), ("x", 1950, 5000)]
    outcome_counts = {"counted": 2, "too_early": 2, "short_career": 1}
    outcome_counts |= {"no_year": 1, "no_player": 1, "unknown_player": 1}
    result = run(
        "career_mart_funnel", batting=("playerid yearid ab", *rows, *invalid_rows)
    )
    assert_same_rows(
        result, [("mart_career_batting", *item) for item in outcome_counts.items()]
    )


def test_name_variants_resolve_transitively_to_lowest_id(run):
    names = {"e": "Meyer", "d": " MEYER", "c": "Meier", "b": "Maier", "a": "Mauser"}
    people = [(playerid, "Jo", last, 1900, 1, 2) for playerid, last in names.items()]
    columns = "playerid namefirst namelast birthyear birthmonth birthday"
    result = run(
        "canonical_player_ids",
        people=(columns, *people, ("f", "Jo", "Meyer", 1900, 1, 3)),
    )
    assert_same_rows(result, [("c", "b"), ("d", "b"), ("e", "b")])


def test_correction_impact_reports_net_change_per_player(run):
    columns = "playerid yearid teamid stint hr"
    early = datetime(2020, 1, 1)
    late = datetime(2020, 1, 2)
    batting = columns, ("a", 1, "T", 1, 5), ("a", 1, "T", 1, 5), ("b", 1, "T", 1, 3)
    changes = [
        ("a", 1, "T", 1, 99, 9, early, "upsert"),
        ("a", 1, "T", 1, None, 1, late, "delete"),
        ("a", 1, "T", 1, 7, 2, late, "upsert"),
        ("b", 1, "T", 1, 3, 3, late, "upsert"),
        ("c", 1, "T", 1, None, 4, late, "upsert"),
        ("d", 1, "T", 1, None, 5, late, "delete"),
    ]
    corrections = f"{columns} change_id issued_at op", *changes
    result = run("correction_impact", batting=batting, batting_corrections=corrections)
    assert_same_rows(result, [("a", -1, 0, 0, -3), ("c", 1, 0, 0, 0)])


def test_milestones_are_reported_once_and_can_share_a_season(run):
    rows = (
        ("a", 1, 99),
        ("a", 3, 1),
        ("a", 4, -1),
        ("a", 5, 401),
        ("b", 1, 100),
        ("b", 1, -1),
    )
    result = run("career_milestones", batting=("playerid yearid hr", *rows))
    milestones = (100, 3), (300, 5), (500, 5)
    assert_same_rows(
        result, [("a", "Al Ash", "home_runs", *milestone) for milestone in milestones]
    )


def test_returning_player_must_be_on_previous_year_roster(run):
    rows = ("a", "T", 1, 10), ("a", "T", 2, 30), ("b", "T", 2, 90), ("b", "T", 4, 0)
    result = run("roster_continuity", batting=("playerid teamid yearid ab", *rows))
    assert_same_rows(
        result, [("T", 1, 1, 0, 0.0), ("T", 2, 2, 1, 0.25), ("T", 4, 1, 0, None)]
    )


def test_competitive_balance_deduplicates_teams(run):
    teams = [
        ("L", 1, *team)
        for team in [("T", 70, 30), ("T", 69, 30), ("U", 30, 70), ("V", 0, 0)]
    ]
    result = run("league_competitive_balance", teams=("lgid yearid teamid w l", *teams))
    assert_same_rows(result, [("L", 1, 2, 0.2, 4.0)])


def test_peak_window_spans_calendar_years_and_earliest_wins_ties(run):
    rows = ("a", 1, 300, 10), ("a", 5, 300, 10), ("a", 6, 300, 10), ("a", 11, 100, 10)
    result = run("career_peak_years", batting=("playerid yearid ab hr", *rows))
    assert_same_rows(result, [("a", 1, 2, 20, 600, 0.5)])


def test_record_progression_includes_retired_players_and_breaks_ties_by_lowest_id(run):
    rows = ("b", 1, 5), ("c", 1, 0), ("a", 3, 5)
    result = run("hr_record_progression", batting=("playerid yearid hr", *rows))
    assert_same_rows(result, [(1, 1, "b", 5), (3, 1, "a", 5), (3, 2, "b", 5)])


def test_missing_seasons_neither_extend_nor_end_title_drought(run):
    seasons = [("F", *season) for season in zip((1, 9, 10, 11, 12, 13, 14), "NyYNNYN")]
    result = run("franchise_title_droughts", teams=("franchid yearid wswin", *seasons))
    assert_same_rows(result, [("F", 7, 2, 2, 1, 9, 1)])


def test_reused_franchise_name_starts_new_period(run):
    seasons = [("F", *season) for season in zip((1, 5, 6, 6, 7), "AAABA")]
    result = run("franchise_name_history", teams=("franchid yearid name", *seasons))
    periods = ("A", 1, 5, 2, False), ("B", 6, 6, 1, False), ("A", 7, 7, 1, True)
    assert_same_rows(result, [("F", *period) for period in periods])


def test_salary_is_compared_across_year_gaps_and_tie_is_not_career_high(run):
    salary_rows = (
        ("a", 1, 0.0),
        ("a", 4, 3.0),
        ("a", 4, 3.0),
        ("a", 5, None),
        ("a", 9, 6.0),
    )
    assert_same_rows(
        run("salary_changes", salaries=("playerid yearid salary", *salary_rows)),
        [
            ("a", 1, 0.0, None, None, None, True),
            ("a", 4, 6.0, 1, 0.0, None, True),
            ("a", 9, 6.0, 4, 6.0, 1.0, False),
        ],
    )


def test_hr_ranking_handles_tied_and_null_totals(run):
    rows = ("b", 500, 7), ("a", 500, 7), ("c", 500, None), ("d", 500, -1)
    result = run("career_hr_ranking", batting=("playerid ab hr", *rows))
    expected = (
        ("a", 7, 1, 1, 0.5),
        ("b", 7, 2, 1, 0.5),
        ("d", -1, 3, 3, 0.25),
        ("c", None, 4, 4, 0.0),
    )
    assert_same_rows(result, expected)


def test_column_profile_breaks_mode_ties_by_lowest_value(run):
    salary_rows = (
        ("é", 2.5),
        ("é", 2.5),
        ("", -1.0),
        ("", -1.0),
        ("É ", 9.0),
        (None, None),
    )
    result = run("source_column_profile", salaries=("teamid salary", *salary_rows))
    assert_same_rows(
        result.filter(
            "table_name = 'salaries' AND column_name IN ('teamid', 'salary', 'lgid')"
        ),
        [
            ("salaries", "teamid", 5, 3, 2, "", None, 0.0, 2.0),
            ("salaries", "salary", 5, 3, 2, None, -1.0, -1.0, 9.0),
            ("salaries", "lgid", 0, 0, 0, None, None, None, None),
        ],
    )
