"""Schemas and keys of the source tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BATTING_SCHEMA = (
    "playerid string, yearid bigint, stint bigint, teamid string, lgid string, g bigint, "
    "ab bigint, r bigint, h bigint, h2b bigint, h3b bigint, hr bigint, rbi bigint, sb bigint, "
    "bb bigint, so bigint"
)

SCHEMAS = {
    "people": (
        "playerid string, namefirst string, namelast string, birthyear bigint, "
        "birthmonth bigint, birthday bigint, birthcountry string, bats string, throws string"
    ),
    "batting": f"{_BATTING_SCHEMA}, edition bigint",
    "pitching": (
        "playerid string, yearid bigint, stint bigint, teamid string, lgid string, w bigint, "
        "l bigint, g bigint, gs bigint, sv bigint, ipouts bigint, h bigint, er bigint, "
        "hr bigint, bb bigint, so bigint, edition bigint"
    ),
    "teams": (
        "yearid bigint, lgid string, teamid string, franchid string, name string, g bigint, "
        "w bigint, l bigint, wswin string, r bigint, ra bigint, attendance bigint"
    ),
    "salaries": (
        "yearid bigint, teamid string, lgid string, playerid string, salary double, edition bigint"
    ),
    "halloffame": (
        "playerid string, yearid bigint, votedby string, ballots bigint, needed bigint, "
        "votes bigint, inducted string, category string"
    ),
    "awardsplayers": "playerid string, awardid string, yearid bigint, lgid string, notes string",
    "batting_corrections": (
        f"change_id bigint, issued_at timestamp, received_at timestamp, op string, {_BATTING_SCHEMA}"
    ),
    "batting_files": "file_name string, csv_text string",
}

# Tables that every source must provide.
CORE_TABLES = (
    "people",
    "batting",
    "pitching",
    "teams",
    "salaries",
    "halloffame",
    "awardsplayers",
)

# Composite keys for batting and pitching records, and for player, team and league seasons.
STINT_KEY = ["playerid", "yearid", "teamid", "stint"]
PLAYER_SEASON_KEY = ["playerid", "yearid"]
TEAM_SEASON_KEY = ["teamid", "yearid"]
LEAGUE_SEASON_KEY = ["lgid", "yearid"]

# Sources call doubles and triples 2B and 3B, which are not plain identifiers in Spark SQL.
RENAMED_COLUMNS = {"2b": "h2b", "3b": "h3b"}


def get_column_types(table: str) -> dict[str, str]:
    """Return a table's declared column types in schema order, or ``{}`` for an unknown table."""
    return (
        dict(field.split() for field in SCHEMAS[table].split(","))
        if table in SCHEMAS
        else {}
    )


def column_name(source_name: str) -> str:
    """Normalize a source column name to its warehouse name."""
    name = source_name.removeprefix("\N{BYTE ORDER MARK}").lower()
    return RENAMED_COLUMNS.get(name, name)


def quoted(name: str) -> str:
    """Quote and escape a name for use as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Rename and cast source columns to the warehouse schema, keeping every row and column.

    Blank strings in non-string columns become null. Any other value that cannot be cast fails the
    job, whether or not the session runs in ANSI mode.
    """
    declared_types = get_column_types(table)
    renamed_df = df.toDF(*map(column_name, df.columns))
    casts = {
        name: strict_cast(name, source_type, declared_types[name], table)
        for name, source_type in renamed_df.dtypes
        if declared_types.get(name, source_type) != source_type
    }
    return renamed_df.withColumns(casts) if casts else renamed_df


def strict_cast(name: str, source_type: str, wanted: str, table: str) -> Column:
    """Cast a column to type ``wanted``. Blank strings become null; invalid or lossy casts fail."""
    value = (
        F.nullif(F.trim(name), F.lit("")) if source_type == "string" else F.col(name)
    )
    cast_value = value.try_cast(wanted)
    is_valid = (
        cast_value.isNotNull()
        if source_type == "string"
        else cast_value.try_cast(source_type) == value
    )
    error_message = F.concat(
        F.lit(f"{table}.{name} is not a {wanted}: "), value.cast("string")
    )
    return F.when(value.isNull() | is_valid, cast_value).otherwise(
        F.raise_error(error_message)
    )
