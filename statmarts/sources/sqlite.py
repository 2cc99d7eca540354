"""A source backed by SQLite database files, read in parallel by the executors.

A table or view may be sharded across any number of files. Tables are read in place, partitioned
by row range, so the files must be on a mount shared by all executors: SQLite cannot seek in HDFS
or an object store. Views cannot be range-partitioned and are evaluated by one task per file.
"""

import math
import os
import sqlite3
import sys
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from functools import cached_property, partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmarts.errors import InvalidSourceError, MissingTableError
from statmarts.runtime import files
from statmarts.schemas import (
    RENAMED_COLUMNS,
    column_name,
    get_column_types,
    conform_to_schema,
)

SQLITE_SUFFIXES = (".sqlite", ".sqlite3", ".db")
ROWS_PER_RANGE = 100_000
BYTES_PER_TASK = 128 * 2**20

_ROWS_PER_BATCH = 10_000

# Maps each Spark type to its Arrow type and the Python types accepted without conversion.
_CELL_TYPES = {
    "bigint": (pa.int64(), {int}),
    "double": (pa.float64(), {float}),
    "string": (pa.string(), {str}),
    "binary": (pa.binary(), {bytes}),
}
_TYPE_PRECEDENCE = ("string", "binary", "double", "bigint")

# SQLite derives type affinity from substrings of a column's declared type, checked in this order.
_AFFINITIES = {
    "bigint": ("INT", "BOOL"),
    "string": ("CHAR", "CLOB", "TEXT"),
    "binary": ("BLOB",),
    "double": ("REAL", "FLOA", "DOUB", "NUM", "DEC"),
}

# Pickle the task functions below by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SqliteSource:
    """Read-only access to the tables and views in the SQLite files matching ``location``."""

    def __init__(
        self, spark: SparkSession, location: str, rows_per_range: int = ROWS_PER_RANGE
    ):
        self.spark = spark
        self.location = location
        self._rows_per_range = rows_per_range
        files_df = spark.read.format("binaryFile").load(location)
        total_bytes, is_mounted = files_df.agg(
            F.sum("length"), F.every(F.col("path").startswith("file:"))
        ).first()
        if is_mounted is False:
            raise InvalidSourceError(
                f"SQLite cannot seek in {location}: use a shared mount"
            )
        self._files = files_df.select("path")
        self._tasks = max(
            spark.sparkContext.defaultParallelism, (total_bytes or 0) // BYTES_PER_TASK
        )

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def read(self, name: str) -> DataFrame:
        """Read a table and conform it to the warehouse schema.

        Columns are matched by name, case-insensitively. In numeric columns, empty strings become
        null and any other string fails the job. String columns are left unchanged.
        """
        if name not in self._tables:
            raise MissingTableError([name], self.location)
        name_mapping, types = self._columns(name)
        cell_types = {
            c: dtype if dtype in _CELL_TYPES else "string" for c, dtype in types.items()
        }
        list_ranges = partial(_list_ranges, name, self._rows_per_range)
        ranges_df = self._files.mapInArrow(
            list_ranges, "path string, range string"
        ).repartition(self._tasks)
        schema = ", ".join(
            f"c{i} {dtype}" for i, dtype in enumerate(cell_types.values())
        )
        df = ranges_df.mapInArrow(
            partial(_read_rows, name, name_mapping, cell_types), schema
        )
        return conform_to_schema(df.toDF(*types), name)

    def fingerprint(self, name: str) -> str:
        # Include write-ahead log (WAL) files, which hold changes that are not yet checkpointed.
        return files.fingerprint(self.spark, f"{self.location}{{,-wal}}")

    @cached_property
    def _tables(self) -> set[str]:
        names_df = self._files.mapInArrow(_list_tables, "name string").distinct()
        return {row.name for row in names_df.collect()}

    def _columns(self, table: str) -> tuple[dict[str, str], dict[str, str]]:
        """Return the source-to-warehouse column name mapping and each column's Spark type."""
        known_types = get_column_types(table)
        list_columns = partial(
            _list_columns,
            table,
            {*known_types, *RENAMED_COLUMNS} if known_types else set(),
        )
        columns_df = self._files.mapInArrow(
            list_columns, "name string, type string, at long"
        ).distinct()
        name_mapping, declared_types = {}, {}
        for column in sorted(
            columns_df.collect(), key=lambda column: (column.at, column.name)
        ):
            name = name_mapping[column.name] = column_name(column.name)
            declared_types.setdefault(name, set()).add(column.type)
        return name_mapping, {
            n: known_types.get(n) or _resolve_common_type(d)
            for n, d in declared_types.items()
        }


def _resolve_common_type(declared_types: set[str]) -> str:
    spark_types = {
        to_spark_type(declared_type) for declared_type in declared_types - {"", "NULL"}
    }
    return next((dtype for dtype in _TYPE_PRECEDENCE if dtype in spark_types), "bigint")


def to_spark_type(declared_type: str) -> str:
    """Map an uppercase SQLite declared type to a Spark type."""
    matches = (
        dtype
        for dtype, substrings in _AFFINITIES.items()
        if any(s in declared_type for s in substrings)
    )
    return next(matches, "string")


def _open_databases(
    parts: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, sqlite3.Connection]]:
    for batch in parts:
        for part in batch.to_pylist():
            path = part["path"].removeprefix("file:")
            # Immutable mode takes no locks and creates no sidecar files, but ignores a pending WAL.
            immutable = int(not os.path.exists(f"{path}-wal"))
            uri = f"file:{quote(path)}?mode=ro&immutable={immutable}"
            with closing(sqlite3.connect(uri, uri=True)) as conn:
                yield part, conn


def _get_table_columns(
    conn: sqlite3.Connection, table: str
) -> list[tuple[str, str, int]]:
    """Return each column's name, declared type and position, or ``[]`` if the table is missing."""
    cursor = conn.execute("SELECT name, type, cid FROM pragma_table_xinfo(?)", [table])
    return [
        (name.lower(), declared_type.upper(), position)
        for name, declared_type, position in cursor
    ]


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


@contextmanager
def _wrap_sqlite_errors(table: str, part: dict) -> Iterator[None]:
    try:
        yield
    except sqlite3.Error as error:
        raise ValueError(
            f"{table} in {part['path']} cannot be staged: {error}"
        ) from error


def _list_tables(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    user_tables_filter = "type IN ('table', 'view') AND name NOT GLOB 'sqlite_*'"
    for _, conn in _open_databases(parts):
        cursor = conn.execute(
            f"SELECT name FROM sqlite_master WHERE {user_tables_filter}"
        )
        yield pa.record_batch(
            {"name": pa.array([name.lower() for (name,) in cursor], pa.string())}
        )


def _list_columns(
    table: str, known: set[str], parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield column names, types and positions, inferring undeclared types (as in views) from data."""
    for part, conn in _open_databases(parts):
        with _wrap_sqlite_errors(table, part):
            columns = _get_table_columns(conn, table)
            untyped_columns = [
                (name, pos)
                for name, dtype, pos in columns
                if not (dtype or name in known)
            ]
            if untyped_columns:
                type_exprs = ", ".join(
                    f"typeof({_blank_as_null(n)})" for n, _ in untyped_columns
                )
                # Deduplicate in Python: DISTINCT may turn a view's join into an unindexed cross join.
                for row in set(
                    conn.execute(f"SELECT {type_exprs} FROM {_quote_identifier(table)}")
                ):
                    columns += [
                        (n, dtype.upper(), pos)
                        for (n, pos), dtype in zip(untyped_columns, row)
                    ]
        if columns:
            yield pa.record_batch(
                list(map(list, zip(*columns))), ["name", "type", "at"]
            )


def _list_ranges(
    table: str, rows_per_range: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part, conn in _open_databases(parts):
        if _get_table_columns(conn, table):
            for clause in _build_range_clauses(conn, table, rows_per_range):
                yield pa.record_batch({"path": [part["path"]], "range": [clause]})


def _build_range_clauses(
    conn: sqlite3.Connection, name: str, rows_per_range: int
) -> Iterable[str]:
    """Return SQL clauses that together select every row of a table or view exactly once."""
    metadata_query = (
        "SELECT type, wr FROM pragma_table_list WHERE name = ? COLLATE NOCASE"
    )
    table_type, without_rowid = conn.execute(metadata_query, [name]).fetchone()
    if table_type == "view":
        return [""]
    if without_rowid:
        return _iter_key_ranges(conn, name, rows_per_range)
    table = _quote_identifier(name)
    bounds_query = (
        f"SELECT (SELECT min(_rowid_) FROM {table}), (SELECT max(_rowid_) FROM {table})"
    )
    min_rowid, max_rowid = conn.execute(bounds_query).fetchone()
    if min_rowid is None:
        return []
    # Rowids may be sparse, so cap the number of ranges at the file's page count.
    (page_count,) = conn.execute("PRAGMA page_count").fetchone()
    step = max(rows_per_range, math.ceil((max_rowid - min_rowid + 1) / page_count))
    starts = range(min_rowid, max_rowid + 1, step)
    return [
        f"WHERE _rowid_ BETWEEN {start} AND {min(start + step - 1, max_rowid)}"
        for start in starts
    ]


def _iter_key_ranges(
    conn: sqlite3.Connection, name: str, rows_per_range: int
) -> Iterator[str]:
    """Yield WHERE clauses for primary key ranges, computed in a single ordered scan."""
    primary_key_query = "SELECT name FROM pragma_table_xinfo(?) WHERE pk ORDER BY pk"
    key_columns = [
        _quote_identifier(column)
        for (column,) in conn.execute(primary_key_query, [name])
    ]
    key = ", ".join(key_columns)
    cursor = conn.execute(f"SELECT {key} FROM {_quote_identifier(name)} ORDER BY {key}")
    lower_bound_filter = "1"
    for values in islice(cursor, rows_per_range, None, rows_per_range):
        bound = ", ".join(map(_to_sql_literal, values))
        yield f"WHERE {lower_bound_filter} AND ({key}) < ({bound})"
        lower_bound_filter = f"({key}) >= ({bound})"
    yield f"WHERE {lower_bound_filter}"


def _to_sql_literal(value: object) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''").replace("\0", "' || char(0) || '") + "'"
    return (
        f"x'{value.hex()}'"
        if isinstance(value, bytes)
        else repr(value).replace("inf", "9e999")
    )


def _read_rows(
    table: str,
    spellings: dict[str, str],
    types: dict[str, str],
    parts: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for part, conn in _open_databases(parts):
        source_names = {
            spellings[column]: column
            for column, _, _ in _get_table_columns(conn, table)
        }
        select_list = ", ".join(
            _cell(source_names.get(column), dtype) for column, dtype in types.items()
        )
        with _wrap_sqlite_errors(table, part):
            cursor = conn.execute(
                f"SELECT {select_list} FROM {_quote_identifier(table)} {part['range']}"
            )
            while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                arrays = [
                    _to_arrow_array(cells, dtype, f"{table}.{column} in {part['path']}")
                    for cells, (column, dtype) in zip(zip(*rows), types.items())
                ]
                yield pa.record_batch(
                    arrays, names=[f"c{i}" for i in range(len(arrays))]
                )


def _cell(column: str | None, dtype: str) -> str:
    """Return the SQL expression for a column: NULL if it is missing, or empty and non-string."""
    if column is None:
        return "NULL"
    return _quote_identifier(column) if dtype == "string" else _blank_as_null(column)


def _blank_as_null(column: str) -> str:
    return f"nullif({_quote_identifier(column)}, '')"


def _to_arrow_array(cells: tuple, dtype: str, error_context: str) -> pa.Array:
    arrow_type, accepted_types = _CELL_TYPES[dtype]
    if not set(map(type, cells)) <= accepted_types | {type(None)}:
        cells = [
            (
                cell
                if type(cell) in accepted_types
                else _convert_cell(cell, dtype, error_context)
            )
            for cell in cells
        ]
    return pa.array(cells, arrow_type)


def _convert_cell(cell: object, dtype: str, error_context: str) -> object:
    """Coerce a value whose SQLite storage class differs from its column's type."""
    if cell is None:
        return None
    if isinstance(cell, int | float):
        if dtype == "string":
            return str(cell)
        if dtype == "double":
            return float(cell)
        if dtype == "bigint" and cell.is_integer():
            return int(cell)
    raise ValueError(f"{error_context} is not a {dtype}: {cell!r}")
