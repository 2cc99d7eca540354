"""Parsing of delivered batting CSV files, where each file may have a different header.

Spark's CSV reader applies one column order to all files, so this module uses built-in functions
to split each line and map its fields to the header of its own file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmarts.operators.joins import skew_join_aggregate
from statmarts.runtime.scratch import materialize
from statmarts.schemas import RENAMED_COLUMNS, get_column_types

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"

LINES_PER_BLOCK = 5_000

_COLUMN_TYPES = get_column_types("batting")
_INTEGER_COLUMNS = [name for name, dtype in _COLUMN_TYPES.items() if dtype == "bigint"]
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_csv_lines(deliveries_df: DataFrame) -> DataFrame:
    """Explode rows of ``file_name`` and ``csv_text`` into numbered lines.

    Each line includes its header's field count (``width``) and the ``positions`` of the batting
    columns. Lines are rebalanced across tasks in blocks, so a large file is parsed in parallel.
    """
    all_lines = F.split(F.regexp_replace("csv_text", _BYTE_ORDER_MARK, ""), r"\r?\n")
    block_starts = F.sequence(F.lit(1), F.size("lines"), F.lit(LINES_PER_BLOCK))
    blocks_df = (
        _add_header_layout(
            deliveries_df.select("file_name", all_lines.alias("lines")),
            F.col("lines")[0],
        )
        .withColumn("start", F.explode(block_starts))
        .withColumn("block", F.slice("lines", F.col("start"), LINES_PER_BLOCK))
        .drop("lines")
        .hint("rebalance", "file_name", "start")
    )
    lines_df = blocks_df.select("*", F.posexplode("block").alias("offset", "raw_text"))
    return lines_df.withColumn("line_no", F.col("start").cast("long") + F.col("offset"))


def read_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Read files of any size from a folder or glob as numbered lines, like :func:`split_csv_lines`.

    Large files are read in parallel blocks. Each task numbers its own lines, and cumulative block
    sizes then convert those positions to line numbers within the file.
    """
    position_columns = {
        "file_name": F.col("_metadata.file_path"),
        "block": F.col("_metadata.file_block_start"),
        "position": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(
        spark.read.text(location, lineSep="\n").withColumns(position_columns), "lines"
    )
    text = F.regexp_replace("value", r"\r\z", "")
    file_window = Window.partitionBy("file_name")
    blocks_df = indexed_df.groupBy("file_name", "block").agg(
        F.count("*").alias("size"),
        F.max("position").alias("last"),
        F.min_by(text, "position").alias("opening"),
    )
    blocks_df = blocks_df.select(
        "file_name",
        "block",
        (F.sum("size").over(file_window.orderBy("block")) - F.col("last")).alias(
            "offset"
        ),
        F.first("opening").over(file_window.orderBy("block")).alias("header"),
    )
    lines_df = skew_join_aggregate(
        indexed_df,
        _add_header_layout(blocks_df, F.col("header")),
        ["file_name", "block"],
    )
    return lines_df.withColumns(
        {"line_no": F.col("position") + F.col("offset"), "raw_text": text}
    )


def parse_batting_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate batting lines, returning one row per non-empty line after the header.

    The columns are ``file_name``, ``line_no``, ``raw_text``, ``status`` and those of ``batting``.
    ``status`` is ``bad_shape`` if the line's field count differs from its header's,
    ``bad_value`` if an integer column has a non-integer value, and otherwise ``ok``. Only ``ok``
    rows have parsed values; fields that are empty or missing from the header are null.
    """
    lines_df = (
        lines_df.filter((F.col("line_no") > 1) & (F.col("raw_text") != ""))
        .withColumn("fields", _split_fields(F.col("raw_text")))
        .withColumns({f"{name}_text": _extract_field(name) for name in _COLUMN_TYPES})
        .withColumns(
            {
                name: F.col(f"{name}_text").try_cast(_COLUMN_TYPES[name])
                for name in _COLUMN_TYPES
            }
        )
        .withColumn("status", _validation_status())
    )
    value_columns = [
        F.when(F.col("status") == OK, F.col(name)).alias(name) for name in _COLUMN_TYPES
    ]
    return lines_df.select("file_name", "line_no", "raw_text", "status", *value_columns)


def _validation_status() -> Column:
    text_columns = {name: F.col(f"{name}_text") for name in _INTEGER_COLUMNS}
    cast_failures = [
        text.isNotNull() & F.col(name).isNull() for name, text in text_columns.items()
    ]
    # The cast alone would also accept a plus sign, tabs and other padding.
    has_invalid_chars = F.concat_ws("", *text_columns.values()).rlike("[^-0-9]")
    return (
        F.when(F.size("fields") != F.col("width"), BAD_SHAPE)
        .when(has_invalid_chars | F.greatest(*cast_failures), BAD_VALUE)
        .otherwise(OK)
    )


def _add_header_layout(rows: DataFrame, header: Column) -> DataFrame:
    positions = [
        F.array_position("header", name).cast("int") - 1 for name in _COLUMN_TYPES
    ]
    return (
        rows.withColumn(
            "header",
            F.transform(_split_fields(F.lower(header)), _normalize_column_name),
        )
        .withColumns({"width": F.size("header"), "positions": F.array(*positions)})
        .drop("header")
    )


def _normalize_column_name(header_field: Column) -> Column:
    name = header_field
    for source_name, target_name in RENAMED_COLUMNS.items():
        name = F.when(header_field == source_name, target_name).otherwise(name)
    return name


def _split_fields(line: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def _extract_field(column: str) -> Column:
    field = F.get("fields", F.col("positions")[list(_COLUMN_TYPES).index(column)])
    return F.nullif(
        field if _COLUMN_TYPES[column] == "string" else F.trim(field), F.lit("")
    )
