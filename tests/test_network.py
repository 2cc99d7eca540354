"""Tests comparing the teammate graph algorithms with brute-force implementations."""

import itertools
from collections import Counter, defaultdict

import pytest

from statmarts.catalog import get_reference_sql
from statmarts.network import queries
from statmarts.network.centrality import compute_player_centrality
from statmarts.network.partners import find_long_time_teammates
from statmarts.network.reach import (
    compute_inductee_distances,
    compute_player_components,
)
from statmarts.operators import pairs
from statmarts.runtime.scratch import Scratch
from statmarts.sources import read_table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.sample_data import read_rows


def line(player, team, year=2000):
    return {"playerid": player, "teamid": team, "yearid": year}


@pytest.fixture(scope="module")
def lines(tiny_source):
    """Generated batting rows plus a chain, a disconnected pair, an isolated player and null keys."""
    chain = [line(f"link{n + step:02}", f"C{n}") for n in range(16) for step in (0, 1)]
    disconnected_pair = [line("～", "I"), line("\U00020bb7", "I"), line("～", "I")]
    edge_cases = [
        line("loner", "L"),
        line(None, "L"),
        line("nowhere", None),
        line("never", "L", None),
    ]
    return read_rows(tiny_source, "batting") + chain + disconnected_pair + edge_cases


@pytest.fixture(scope="module")
def rosters(lines):
    players_by_team_season = defaultdict(set)
    for row in lines:
        if None not in (row["playerid"], row["teamid"], row["yearid"]):
            players_by_team_season[row["teamid"], row["yearid"]].add(row["playerid"])
    return list(players_by_team_season.values())


def compute_nearest_seeds(rosters, seeds):
    """Map each reachable player to (distance, nearest seed) by BFS, breaking ties by lowest seed."""
    visited = {seed: (0, seed) for seed in seeds}
    for distance in itertools.count(1):
        candidates = defaultdict(list)
        for roster in rosters:
            for player in roster - visited.keys():
                candidates[player] += [
                    visited[teammate][1] for teammate in roster if teammate in visited
                ]
        frontier = {
            player: (distance, min(seed_ids))
            for player, seed_ids in candidates.items()
            if seed_ids
        }
        if not frontier:
            return visited
        visited |= frontier


def test_components_match_brute_force(table, lines, rosters):
    unvisited, expected = set().union(*rosters), []
    while unvisited:
        component = compute_nearest_seeds(rosters, [min(unvisited)])
        expected += [(player, min(component), len(component)) for player in component]
        unvisited -= component.keys()
    assert_same_rows(compute_player_components(table("batting", lines)), expected)


def test_inductee_distances_match_brute_force(table, tiny_source, lines, rosters):
    ballots = read_rows(tiny_source, "halloffame") + [
        {"playerid": player, "inducted": inducted, "category": "Player"}
        for player, inducted in [
            ("link00", "Y"),
            ("link16", "Y"),
            ("loner", "y"),
            ("never", "Y"),
        ]
    ]
    players = set().union(*rosters)
    inductees = {
        b["playerid"]
        for b in ballots
        if (b["inducted"], b["category"]) == ("Y", "Player")
    }
    nearest_seeds = compute_nearest_seeds(rosters, inductees & players)
    assert nearest_seeds["link08"] == (8, "link00")
    assert_same_rows(
        compute_inductee_distances(
            table("batting", lines), table("halloffame", ballots)
        ),
        [(player, *nearest_seeds.get(player, (None, None))) for player in players],
    )


@pytest.mark.usefixtures("either_relay_layout")
@pytest.mark.parametrize(
    "max_together", [10**6, 10], ids=["no hot players", "hot players"]
)
def test_centrality_matches_brute_force(table, lines, rosters, max_together):
    degrees = Counter(player for roster in rosters for player in roster)
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(10):
        contributions = Counter()
        for roster in rosters:
            share = sum(scores[player] / degrees[player] for player in roster) / len(
                roster
            )
            contributions.update(dict.fromkeys(roster, share))
        scores = {
            player: 0.15 / len(degrees) + 0.85 * contributions[player]
            for player in degrees
        }
    result_df = compute_player_centrality(
        table("batting", lines), max_together=max_together
    )
    assert_same_rows(
        result_df, [(player, degrees[player], scores[player]) for player in degrees]
    )


def test_centrality_survives_eviction_of_all_cached_blocks(
    spark, table, lines, monkeypatch
):
    batting = table("batting", lines)
    original_save = Scratch.save
    evicted = []
    expected_df = compute_player_centrality(batting, passes=3)

    def save_and_evict_blocks(scratch, df):
        saved = original_save(scratch, df)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            evicted.append(rdd.unpersist(True))
        return saved

    monkeypatch.setattr(Scratch, "save", save_and_evict_blocks)
    assert_same_rows(compute_player_centrality(batting, passes=3), expected_df)
    assert evicted


@pytest.mark.parametrize("max_listed", [0, 11])
def test_teammate_pairs_match_reference_sql_regardless_of_max_listed(
    spark, awkward_source, monkeypatch, max_listed
):
    monkeypatch.setattr(pairs, "ROWS_PER_SLICE", 7)
    result_df = find_long_time_teammates(
        read_table(spark, awkward_source, "batting"), max_listed=max_listed
    )
    assert_matches_sql(
        result_df, get_reference_sql(queries.teammate_pairs), awkward_source
    )


def test_large_roster_is_not_expanded_into_pairs(table):
    """A self-join of the 40,000-player roster would take 800 million comparisons."""
    large_roster = [line(f"p{n}", "HUGE") for n in range(40_000)]
    two_player_rosters = [
        line(f"p{n}", f"T{n // 2}", year) for n in range(40_000) for year in range(4)
    ]
    assert (
        find_long_time_teammates(
            table("batting", large_roster + two_player_rosters)
        ).count()
        == 20_000
    )
