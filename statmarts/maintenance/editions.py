"""Split source data by edition and compute diffs between editions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmarts.functions.metrics import earned_run_average
from statmarts.marts.pitching import MIN_CAREER_OUTS, MODERN_PITCHING_START_YEAR
from statmarts.marts.players import registered


def known_by(edition: int) -> Column:
    """Return a predicate for rows present as of ``edition``. Null editions always match."""
    return F.col("edition").isNull() | (F.col("edition") <= edition)


def split_by_edition(df: DataFrame, editions: Sequence[int]) -> list[DataFrame]:
    """Return the rows added by each of the ascending ``editions``, followed by all later rows."""
    as_of_filters = [F.lit(False), *map(known_by, editions), F.lit(True)]
    return [
        df.filter(current & ~previous)
        for previous, current in zip(as_of_filters, as_of_filters[1:])
    ]


def diff_career_pitching(
    pitching: DataFrame,
    people: DataFrame,
    old_edition: int,
    since: int = MODERN_PITCHING_START_YEAR,
    min_outs: int = MIN_CAREER_OUTS,
) -> DataFrame:
    """Return pitchers ``added``, ``removed`` or ``changed`` in the career mart since an edition.

    The old and new career totals are aggregated in a single pass to avoid a self-join.
    """

    def aggregate_snapshot(condition: Column) -> Column:
        outs, wins, earned_runs = (
            F.sum(F.when(condition, F.col(c))) for c in ("ipouts", "w", "er")
        )
        era = earned_run_average(earned_runs, outs)
        metrics = F.struct(outs.alias("outs"), wins.alias("wins"), era.alias("era"))
        return F.when(outs >= min_outs, metrics)

    old, new = F.col("old"), F.col("new")
    diff_df = (
        pitching.filter(F.col("yearid") >= since)
        .groupBy("playerid")
        .agg(
            aggregate_snapshot(known_by(old_edition)).alias("old"),
            aggregate_snapshot(F.lit(True)).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
    )
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    metric_columns = [
        F.col(snapshot)[metric].alias(f"{snapshot}_{metric}")
        for metric in ("outs", "wins", "era")
        for snapshot in ("old", "new")
    ]
    return registered(diff_df, people).select(
        "playerid", change_type.alias("change_type"), *metric_columns
    )
