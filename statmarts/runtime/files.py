"""File utilities for any file system accessible through the session's Hadoop configuration."""

import re
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmarts.errors import InputError
from statmarts.schemas import quoted

SUCCESS_MARKER = "_SUCCESS"

_SAFE_NAME_PATTERN = re.compile(r"[^\W_][\w -]*")
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-.*|_SUCCESS.*)|_temporary|\.spark-staging-.*|\w+=.*"
)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def safe_join(folder: str, name: str) -> str:
    """Join ``folder`` and ``name``, rejecting names that could allow path traversal."""
    if not _SAFE_NAME_PATTERN.fullmatch(name):
        raise InputError(
            f"{name!r} is not usable as a name: use letters, digits, '_' and '-'"
        )
    return f"{folder.rstrip('/')}/{name}"


def unique(prefix: str) -> str:
    """Return ``prefix`` with a random UUID suffix to avoid collisions between jobs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def fingerprint(spark: SparkSession, pattern: str) -> str:
    """Hash the path, size and modification time of all files under ``pattern``, recursively."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(pattern)
    )
    return str(
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder the caller created in this run with a :func:`unique` name."""
    fs, path = resolve_hadoop_path(spark, folder)
    fs.delete(path, True)


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = resolve_hadoop_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, file: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    fs, path = resolve_hadoop_path(spark, file)
    temp_path = path.suffix(unique(".pending"))
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"another job has written {file} first")


def write_parquet(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int = 0,
) -> DataFrame:
    """Write rows to a new Parquet folder with a ``_SUCCESS`` marker and read them back."""
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.partitionBy(*partition_by).parquet(folder)
    return read_parquet(rows.sparkSession, folder, rows.schema)


def read_parquet(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a Parquet folder with ``schema``, preserving its column order even if partitioned."""
    df = spark.read.schema(schema).parquet(folder)
    return df if df.columns == schema.names else df.select(*map(quoted, schema.names))


def resolve_output_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Return the path of an output folder after checking that it is safe to overwrite.

    A folder containing anything other than Spark output files is rejected, so that a mistyped
    path cannot cause data loss.
    """
    folder = safe_join(parent, name)
    unexpected = [
        entry
        for entry in list_names(spark, folder)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(entry)
    ]
    if unexpected:
        raise FileExistsError(
            f"{folder} is not an earlier output: it holds {unexpected[0]}"
        )
    return folder
