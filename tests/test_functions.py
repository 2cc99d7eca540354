import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from statmarts.functions.aggregates import latest_value
from statmarts.functions.metrics import innings
from statmarts.functions.numbers import decade, to_millions, rounded_ratio
from statmarts.functions.predicates import is_in_null_safe
from statmarts.functions.text import format_count, last_word, format_millions
from statmarts.marts.careers import aggregate_career_totals
from tests.comparing import assert_same_rows, rows_of


def evaluate_expression(spark, dtype, values, expression):
    df = spark.createDataFrame([(value,) for value in values], f"x {dtype}")
    return [result for (result,) in rows_of(df.select(expression))]


@pytest.mark.parametrize("places", [1, 2, 3])
def test_rounded_ratio_matches_exact_half_up_rounding(spark, places):
    pairs = [(n, d) for n in range(-60, 61) for d in (-80, -3, 1, 7, 16, 40, 80, 2000)]
    pairs.append((575 * 10**12 - 1, 2000 * 10**12))
    fractions_df = spark.createDataFrame(pairs, "n long, d long")
    ratios_df = fractions_df.select("*", rounded_ratio("n", "d", places))
    for n, d, actual in rows_of(ratios_df):
        exact = Fraction(n, d) * 10**places
        assert (
            actual
            == math.copysign(math.floor(abs(exact) + Fraction(1, 2)), exact)
            / 10**places
        )


def test_rounded_ratio_is_null_for_zero_denominator_or_null_operand(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (None, 1), (1, None)], "n long, d long")
    assert rows_of(df.select(rounded_ratio("n", "d", 3))) == [(None,)] * 4


def test_season_count_is_exact_inside_and_outside_bitmask_range(spark):
    random_choice = random.Random(1).choice
    years = [*range(1850, 2055), -64, 0, 64, 1919 + 2**32, 2**63 - 1, -(2**63), None]
    rows = [(n % 9, random_choice(years)) for n in range(1500)] + [(9, None)]
    df = spark.createDataFrame(rows, "playerid long, yearid long")
    expected_aggs = (F.min("yearid"), F.max("yearid"), F.count_distinct("yearid"))
    assert_same_rows(
        aggregate_career_totals(df), df.groupBy("playerid").agg(*expected_aggs)
    )


def test_latest_value_preserves_null_and_breaks_ties_by_value(spark):
    rows = [
        (1, 2000, "z"),
        (1, 2001, None),
        (2, 2001, "a"),
        (2, 2001, "b"),
        (2, 2001, None),
    ]
    grouped = spark.createDataFrame(rows, "key long, year long, name string").groupBy(
        "key"
    )
    assert_same_rows(
        grouped.agg(latest_value("name", by="year")), [(1, None), (2, "b")]
    )


def test_numeric_conversions(spark):
    assert evaluate_expression(spark, "long", [1989, 1990, -1, None], decade("x")) == [
        1980,
        1990,
        -10,
        None,
    ]
    assert evaluate_expression(spark, "long", [3000, 3001, 3002], innings("x")) == [
        1000.0,
        1000.3,
        1000.7,
    ]
    assert evaluate_expression(
        spark, "double", [575e3, 1325e3, -5e3], to_millions("x")
    ) == [0.58, 1.33, -0.01]


def test_is_in_null_safe_matches_null(spark):
    assert evaluate_expression(
        spark, "long", [1, 2, None], is_in_null_safe("x", [1, None])
    ) == [True, False, True]
    assert not any(
        evaluate_expression(spark, "long", [1, None], is_in_null_safe("x", []))
    )


def test_last_word_handles_unicode_whitespace(spark):
    cases = {"Bo Baker Jr.": "Jr.", "A B": "B", "A\nB \n": "B", "A　B ": "B"}
    cases |= {"x" * 50_000 + " y": "y", "  ": None, "": None, None: None}
    assert evaluate_expression(spark, "string", cases, last_word("x")) == list(
        cases.values()
    )


def test_number_formatting(spark):
    amounts = evaluate_expression(
        spark, "double", [0.5, 1234.0, None], format_millions("x")
    )
    assert amounts == ["$0.50M", "$1234.00M", None]
    assert evaluate_expression(spark, "long", [0, 1234567], format_count("x")) == [
        "0",
        "1,234,567",
    ]
