"""Baseball rate statistics. Inputs are totals, so career rates never average season rates.

A rate is null if any input is null or its denominator is zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmarts.functions.numbers import ColumnOrName, as_column, rounded_ratio

OUTS_PER_INNING = 3
OUTS_PER_GAME = 27


def batting_average(
    hits: ColumnOrName = "hits", at_bats: ColumnOrName = "at_bats"
) -> Column:
    """Return hits per at-bat."""
    return rounded_ratio(hits, at_bats, 3)


def on_base_rate(
    hits: ColumnOrName = "hits",
    walks: ColumnOrName = "walks",
    at_bats: ColumnOrName = "at_bats",
) -> Column:
    """Return (hits + walks) / (at-bats + walks), excluding hit-by-pitch and sacrifice flies."""
    hits, walks, at_bats = map(as_column, (hits, walks, at_bats))
    return rounded_ratio(hits + walks, at_bats + walks, 3)


def slugging(
    hits: ColumnOrName = "hits",
    doubles: ColumnOrName = "doubles",
    triples: ColumnOrName = "triples",
    home_runs: ColumnOrName = "home_runs",
    at_bats: ColumnOrName = "at_bats",
) -> Column:
    """Return total bases per at-bat."""
    hits, doubles, triples, home_runs = map(
        as_column, (hits, doubles, triples, home_runs)
    )
    return rounded_ratio(hits + doubles + 2 * triples + 3 * home_runs, at_bats, 3)


def slash_line() -> dict[str, Column]:
    """Return the AVG, OBP and SLG expressions, using the default input column names."""
    return {"batting_avg": batting_average(), "obp": on_base_rate(), "slg": slugging()}


def earned_run_average(
    earned_runs: ColumnOrName = "earned_runs", outs: ColumnOrName = "ip_outs"
) -> Column:
    """Return earned runs per nine innings."""
    return rounded_ratio(as_column(earned_runs) * OUTS_PER_GAME, outs, 2)


def innings(outs: ColumnOrName = "ip_outs") -> Column:
    """Return innings to one decimal place. Thirds are .3 and .7, not box-score .1 and .2."""
    return rounded_ratio(outs, F.lit(OUTS_PER_INNING), 1)


def win_percentage(wins: ColumnOrName, losses: ColumnOrName) -> Column:
    """Return wins / (wins + losses)."""
    return rounded_ratio(wins, as_column(wins) + as_column(losses), 3)
