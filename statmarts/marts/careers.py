"""Aggregate season records to one row per player."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmarts.functions.aggregates import bit_mask

# Start year of each 64-year bitmask. Together the masks cover 1856 to 2047.
_MASK_STARTS = range(1856, 2048, 64)


def aggregate_career_totals(
    df: DataFrame, *totals: Column, modern_from: int | None = None
) -> DataFrame:
    """Compute ``debut_year``, ``final_year``, distinct ``seasons`` and ``totals`` per player.

    If ``modern_from`` is set, the first three are also computed from that year onward and prefixed
    with ``modern_``.

    ``count_distinct`` would shuffle one row per player and year, which is nearly the whole table.
    Using one bit per year lets each task pre-aggregate a career to a single row. Only years outside
    the bitmask range fall back to a distinct count; if there are none, that scan reads only the
    Parquet footers.
    """
    year = F.col("yearid")
    year_exprs_by_prefix = {"": year}
    if modern_from is not None:
        year_exprs_by_prefix["modern_"] = F.when(year >= modern_from, year)
    span_aggs = []
    out_of_range_aggs = []
    season_exprs = {}
    for prefix, year_expr in year_exprs_by_prefix.items():
        in_range_seasons = sum(
            F.bit_count(bit_mask(year_expr, start)) for start in _MASK_STARTS
        )
        span_exprs = {
            "debut_year": F.min(year_expr),
            "final_year": F.max(year_expr),
            "seasons": in_range_seasons,
        }
        span_aggs += [expr.alias(prefix + name) for name, expr in span_exprs.items()]
        out_of_range_aggs.append(F.count(year_expr).alias(f"{prefix}strays"))
        season_exprs[f"{prefix}seasons"] = F.col(f"{prefix}seasons") + F.zeroifnull(
            f"{prefix}strays"
        )

    df = df.filter(F.col("playerid").isNotNull())
    careers = df.groupBy("playerid").agg(*span_aggs, *totals)
    out_of_range_df = df.filter(
        (year < _MASK_STARTS.start) | (year >= _MASK_STARTS.stop)
    )
    out_of_range_df = (
        out_of_range_df.select("playerid", "yearid")
        .distinct()
        .groupBy("playerid")
        .agg(*out_of_range_aggs)
    )
    return (
        careers.join(out_of_range_df, "playerid", "left")
        .withColumns(season_exprs)
        .select(*careers.columns)
    )


def career_span_columns(years_col: str) -> dict[str, Column]:
    """Derive ``debut_year``, ``final_year`` and ``seasons`` from an array of distinct years."""
    return {
        "debut_year": F.array_min(years_col),
        "final_year": F.array_max(years_col),
        "seasons": F.size(years_col).cast("long"),
    }
