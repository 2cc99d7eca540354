"""Tests for models and estimates: holdout accuracy, data leakage and brute-force comparisons."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from statmarts.analytics import estimates
from statmarts.analytics.queries import approx_player_counts, approx_salary_quantiles
from statmarts.marts.queries import mart_career_batting
from statmarts.models import queries
from statmarts.models.induction import predict_induction
from statmarts.models.pay import predict_salaries
from statmarts.models.power import compute_adjusted_power
from statmarts.models.projection import project_home_runs
from statmarts.models.styles import SLASH_LINE, STYLE_RATES, cluster_batters
from statmarts.sources import read_table, read_tables
from tests.comparing import assert_same_rows, rows_of, run_sql
from tests.sample_data import read_rows

PARAMETRIZE_SOURCES = pytest.mark.parametrize(
    "tables", ["small_source", "awkward_source"]
)


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_induction_model_ranks_holdout_inductees_higher_without_leakage(
    spark, small_source
):
    result_df = queries.hof_induction_model(spark, small_source)
    holdout = result_df.where(F.col("split") == "test").toPandas()
    positive_scores = holdout.probability[holdout.inducted].to_numpy()
    negative_scores = holdout.probability[~holdout.inducted].to_numpy()
    assert len(positive_scores) >= 20
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.9

    table_names = ("batting", "pitching", "people", "awardsplayers", "halloffame")
    *feature_dfs, ballots = read_tables(spark, small_source, *table_names)
    train_ballots = ballots.join(
        result_df.where(F.col("split") == "train"), "playerid", "left_semi"
    )
    retrained_df = predict_induction(*feature_dfs, train_ballots).select(
        "playerid", F.col("probability").alias("p")
    )
    max_diff_df = result_df.join(retrained_df, "playerid").agg(
        F.max(F.abs(F.col("p") - F.col("probability")))
    )
    assert max_diff_df.first()[0] < 1e-6


def test_salary_model_predicts_holdout_years_without_leakage(spark, small_source):
    result_df = queries.salary_model(spark, small_source)
    holdout = result_df.where(F.col("split") == "test").toPandas()
    log_errors = np.log(holdout.predicted_pay / holdout.pay)
    assert root_mean_square(log_errors) <= 0.6 * np.log(holdout.pay).std(ddof=0)

    table_names = ("salaries", "batting", "pitching", "people")
    salaries, *feature_dfs = read_tables(spark, small_source, *table_names)
    factor = F.when(F.col("yearid") >= 2012, 9).otherwise(1)
    inflated_df = predict_salaries(
        salaries.withColumn("salary", F.col("salary") * factor), *feature_dfs
    )
    assert_same_rows(inflated_df.drop("pay"), result_df.drop("pay"))


def test_projection_beats_naive_baseline_without_leakage(spark, small_source):
    result_df = queries.home_run_projection(spark, small_source)
    labelled = result_df.dropna(subset="next_hr").toPandas()
    baseline_rmse = root_mean_square(labelled.home_runs - labelled.next_hr)
    assert (
        root_mean_square(labelled.predicted_hr - labelled.next_hr)
        <= 0.95 * baseline_rmse
    )

    batting, people = read_tables(spark, small_source, "batting", "people")
    point_in_time_df = project_home_runs(batting.where(F.col("yearid") <= 2009), people)
    full_history_df = result_df.where(F.col("yearid") == 2009)
    assert_same_rows(point_in_time_df.drop("next_hr"), full_history_df.drop("next_hr"))


def test_projection_is_robust_to_a_third_of_rows_sharing_one_id(spark, small_source):
    batting, people = read_tables(spark, small_source, "batting", "people")
    is_shared = F.pmod(F.xxhash64(*batting.columns), F.lit(3)) == 0
    skewed_df = batting.withColumn(
        "playerid", F.when(is_shared, "all").otherwise(F.col("playerid"))
    )
    labelled = project_home_runs(skewed_df, people).toPandas().dropna()
    baseline_rmse = root_mean_square(labelled.home_runs - labelled.next_hr)
    assert (
        root_mean_square(labelled.predicted_hr - labelled.next_hr)
        <= 0.95 * baseline_rmse
    )


def test_projection_is_robust_to_shared_id_with_extreme_totals(
    spark, table, small_source
):
    batting, people = read_tables(spark, small_source, "batting", "people")
    outlier_rows = [
        {"playerid": "all", "yearid": y, "ab": 10**7, "hr": 10**5}
        for y in range(1990, 2020)
    ]
    labelled = (
        project_home_runs(batting.union(table("batting", outlier_rows)), people)
        .toPandas()
        .dropna()
    )
    baseline_rmse = root_mean_square(labelled.home_runs - labelled.next_hr)
    assert (
        root_mean_square(labelled.predicted_hr - labelled.next_hr)
        <= 0.95 * baseline_rmse
    )


@pytest.mark.parametrize("tables", ["awkward_source", "worked_source"])
@pytest.mark.parametrize(
    "query, limits, facts",
    [
        (
            queries.hof_induction_model,
            (0, 1),
            """SELECT playerid, max(yearid) AS y,
                      if(y < 1990, 'train', if(y < 2010, 'test', 'recent')),
                      EXISTS (FROM halloffame WHERE playerid = people.playerid
                                                AND inducted = 'Y' AND category = 'Player')
               FROM people JOIN batting USING (playerid)
               GROUP BY playerid HAVING sum(ab) >= 500 AND y IS NOT NULL""",
        ),
        (
            queries.salary_model,
            (1e-99, 1e99),
            """SELECT playerid, yearid, if(yearid < 2012, 'train', 'test'), sum(salary)
               FROM salaries WHERE playerid IS NOT NULL AND yearid IS NOT NULL
               GROUP BY ALL HAVING sum(salary) > 0""",
        ),
        (
            queries.home_run_projection,
            (0, 1e99),
            """WITH seasons AS (SELECT playerid, yearid, sum(ab) AS ab, sum(hr) AS hr FROM batting
                                WHERE playerid IS NOT NULL GROUP BY ALL)
               SELECT s.playerid, s.yearid, s.hr, n.hr FROM seasons AS s
               LEFT JOIN seasons AS n ON n.playerid = s.playerid AND n.yearid = s.yearid + 1
               WHERE s.yearid >= 2009 AND s.ab >= 100 AND s.hr IS NOT NULL""",
        ),
    ],
    ids=["induction", "salary", "projection"],
)
def test_every_row_has_a_prediction_within_bounds(
    spark, request, tables, query, limits, facts
):
    source = request.getfixturevalue(tables)
    rows = rows_of(query(spark, source))
    assert_same_rows([row[:-1] for row in rows], run_sql(facts, source))
    assert all(limits[0] <= row[-1] <= limits[1] for row in rows)


@pytest.mark.parametrize("freaks", [0, 2], ids=["plain", "with outliers"])
def test_archetype_clusters_are_compact_and_converged(
    spark, table, small_source, freaks
):
    batting, people = read_tables(spark, small_source, "batting", "people")
    outlier_keys = [{"playerid": f"freak{n}"} for n in range(freaks)]
    outlier_stats = {"ab": 500, "h": 150, "hr": 900, "bb": 50, "so": 90, "sb": 5}
    batting = batting.union(
        table("batting", [key | outlier_stats for key in outlier_keys])
    )
    result = cluster_batters(
        batting, people.union(table("people", outlier_keys))
    ).toPandas()
    rates = result[list(STYLE_RATES)]
    z_scores = (rates - rates.mean()) / rates.std(ddof=0)
    centroids = z_scores.groupby(result.archetype).mean()
    distances = np.square(z_scores.to_numpy()[:, None] - centroids.to_numpy()).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        distances[result.index, result.archetype].sum()
        <= 0.5 * np.square(z_scores.to_numpy()).sum()
    )
    assert (distances.argmin(axis=1) == result.archetype).mean() >= 0.95


@pytest.mark.parametrize("hitters", [1, 3])
def test_clustering_handles_fewer_hitters_than_clusters(table, hitters):
    stats = {"ab": 500, "hr": 1, "bb": 1, "so": 1, "sb": 1}
    rows = [{"playerid": f"p{n}", "h": n} | stats for n in range(hitters)]
    result_df = cluster_batters(table("batting", rows), table("people", rows))
    assert sorted(row[-1] for row in rows_of(result_df)) == list(range(hitters))


@PARAMETRIZE_SOURCES
def test_similar_batters_are_exact_nearest_neighbours(spark, request, tables):
    source = request.getfixturevalue(tables)
    careers = (
        mart_career_batting(spark, source).toPandas().dropna(subset=list(SLASH_LINE))
    )
    ids = careers.playerid.tolist()
    rates = np.rint(careers[list(SLASH_LINE)].to_numpy() * 1000)
    expected = []
    for player, player_rates in zip(ids, rates):
        distances = np.sqrt(np.square(rates - player_rates).sum(axis=1)) / 1000
        nearest = sorted(
            (d, other) for d, other in zip(distances, ids) if other != player
        )[:5]
        expected += [
            (player, rank, other, d) for rank, (d, other) in enumerate(nearest, 1)
        ]
    assert_same_rows(queries.similar_batters(spark, source), expected)


@pytest.mark.usefixtures("either_relay_layout")
@pytest.mark.parametrize(
    "max_together", [10**6, 12], ids=["no hot players", "hot players"]
)
def test_adjusted_power_matches_brute_force(spark, awkward_source, max_together):
    valid_rows = [
        (row["playerid"], (row["lgid"], row["yearid"]), row["ab"], row["hr"])
        for row in read_rows(awkward_source, "batting")
        if all(
            row[column] is not None
            for column in ("playerid", "lgid", "yearid", "ab", "hr")
        )
        and row["ab"] > 0
        and row["hr"] >= 0
    ]
    overall_hr_rate = sum(hr for *_, hr in valid_rows) / sum(
        ab for *_, ab, _ in valid_rows
    )

    def fit_factors(key_index, fixed_factors):
        actual, expected = Counter(), Counter()
        for *keys, ab, hr in valid_rows:
            actual[keys[key_index]] += hr
            expected[keys[key_index]] += (
                overall_hr_rate * ab * fixed_factors[keys[1 - key_index]]
            )
        return {key: (actual[key] + 5) / (expected[key] + 5) for key in expected}

    season_factors = defaultdict(lambda: 1)
    for _ in range(10):
        player_factors = fit_factors(0, season_factors)
        season_factors = fit_factors(1, player_factors)
    expected_rows = []
    for player, power in player_factors.items():
        player_rows = [
            (ab, hr, hr / season_factors[season])
            for key, season, ab, hr in valid_rows
            if key == player
        ]
        at_bats, home_runs, adjusted_hr = map(sum, zip(*player_rows))
        expected_rows.append((player, at_bats, home_runs, power, adjusted_hr))
    batting = read_table(spark, awkward_source, "batting")
    assert_same_rows(
        compute_adjusted_power(batting, max_together=max_together), expected_rows
    )


@PARAMETRIZE_SOURCES
def test_approx_player_counts_are_within_tolerance(spark, request, tables):
    source = request.getfixturevalue(tables)
    ids_by_period = defaultdict(list)
    for row in read_rows(source, "batting") + read_rows(source, "pitching"):
        if row["playerid"] is not None and (year := row["yearid"]) is not None:
            for period in [("year", year), ("decade", year // 10 * 10), ("all", None)]:
                ids_by_period[period].append(row["playerid"])
    actual = rows_of(approx_player_counts(spark, source))
    assert_same_rows(
        [row[:3] for row in actual],
        [(*p, len(ids)) for p, ids in ids_by_period.items()],
    )
    for grain, start, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(ids_by_period[grain, start])), rel=0.05, abs=2
        )


def test_duplicate_sketches_do_not_double_count_players(spark, awkward_source):
    tables = read_tables(spark, awkward_source, "batting", "pitching")
    sketches = estimates.build_yearly_player_sketches(*tables)
    assert_same_rows(
        estimates.estimate_distinct_players(sketches.union(sketches)).drop("row_count"),
        estimates.estimate_distinct_players(sketches).drop("row_count"),
    )


@PARAMETRIZE_SOURCES
def test_approx_salary_quantiles_are_within_one_percentile(spark, request, tables):
    source = request.getfixturevalue(tables)
    salaries_by_year = defaultdict(list)
    for row in read_rows(source, "salaries"):
        if row["yearid"] is not None and row["salary"] is not None:
            salaries_by_year[row["yearid"]].append(row["salary"])
            salaries_by_year[None].append(row["salary"])
    actual = rows_of(approx_salary_quantiles(spark, source))
    expected = [
        (year, pct, len(salaries_by_year[year]))
        for year in salaries_by_year
        for pct in estimates.PERCENTILES
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    for year, pct, n, estimate in actual:
        salaries = np.array(salaries_by_year[year])
        assert estimate in salaries
        assert (salaries < estimate).sum() <= n * (pct + 1) / 100 + 1
        assert (salaries <= estimate).sum() >= n * (pct - 1) / 100 - 1
