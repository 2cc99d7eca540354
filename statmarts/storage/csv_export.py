"""CSV exports whose values round-trip losslessly through other tools.

An export is a folder of UTF-8 files, each with a header, whose names sort in row order. Null is
written as an empty field and an empty string as ``""``. Quoting follows RFC 4180, and numbers are
written without scientific notation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    FractionalType,
    MapType,
    StructField,
    StructType,
)

from statmarts.operators.ranking import add_row_numbers_by_chunk
from statmarts.runtime import files
from statmarts.schemas import quoted

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Enough decimal places to represent the smallest double.
_DECIMAL_FORMAT = "0.0" + "#" * 340

# Spark reads "" as null unless nullValue is set to something else. U+FFFF is a noncharacter.
_NULL_SENTINEL = chr(0xFFFF)


def export_csv(df: DataFrame, exports_dir: str, name: str) -> None:
    """Overwrite the folder ``name`` in ``exports_dir`` with CSV files, preserving row order."""
    fields = df.schema.fields
    # In a single-column export, an empty field would be an empty line, which readers skip.
    null_value = '""' if len(fields) == 1 else ""
    formatted_df = df.select(
        [_format_csv_field(field).alias(field.name) for field in fields]
    )
    folder = files.resolve_output_folder(df.sparkSession, exports_dir, name)
    formatted_df.write.options(nullValue=null_value, **_CSV_OPTIONS).csv(
        folder, mode="overwrite"
    )


def read_export(
    spark: SparkSession, exports_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a CSV export. Row order is not guaranteed."""
    reader = spark.read.options(
        multiLine=True, nullValue=_NULL_SENTINEL, **_CSV_OPTIONS
    )
    return reader.schema(schema).csv(files.safe_join(exports_dir, name))


def read_export_with_row_numbers(
    spark: SparkSession, exports_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a CSV export and add a 1-based ``row_no`` column in file order."""
    df = read_export(spark, exports_dir, name, schema)
    return add_row_numbers_by_chunk(df, F.col("_metadata.file_name"), "row_no")


def count_records(
    spark: SparkSession, exports_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Return one row with the ``exported_rows`` count. Multiline records count once."""
    return read_export(spark, exports_dir, name, schema).agg(
        F.count("*").alias("exported_rows")
    )


def _format_csv_field(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, FractionalType):
        text = value.cast("string")
        fixed_point = F.call_function("format_number", value, F.lit(_DECIMAL_FORMAT))
        return F.when(text.contains("E"), fixed_point).otherwise(text)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return F.to_json(value)
    if isinstance(field.dataType, BinaryType):
        return F.hex(value)
    return value
