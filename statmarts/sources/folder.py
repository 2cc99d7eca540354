"""A source backed by a folder with one file or subfolder per table."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession

from statmarts.errors import InvalidSourceError, MissingTableError
from statmarts.runtime import files
from statmarts.schemas import conform_to_schema

log = logging.getLogger(__name__)

_CSV_PATTERN = re.compile(r"(.+)\.csv(?:\.(?:gz|bz2|zst|lz4|snappy|deflate))?")
_PARQUET_PATTERN = re.compile(r"(.+?)(?:\.(?:snappy|gz|gzip|zstd|lz4))?\.parquet")
_UNSUPPORTED_FILE_PATTERN = re.compile(
    r".+\.(?:csv|parquet|tsv|json|jsonl|orc|avro)(?:\..+)?"
)

_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "mode": "FAILFAST",
}

# These tables contain only IDs and numbers. No field spans lines, so their files are splittable.
_SINGLE_LINE_TABLES = ("batting", "pitching", "salaries", "batting_corrections")


class FolderSource:
    """Tables stored as ``<table>.parquet``, ``<table>.csv`` or a Parquet folder ``<table>``.

    Each entry may be one file or a folder of files, and CSV files may be compressed. Table names
    are lowercased, and their dots become underscores. Unsupported data formats raise an error on
    read instead of being silently skipped. Non-data files, such as a licence, are ignored.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._entries: dict[str, list[str]] = {}
        for entry in files.list_names(spark, self.location):
            if entry[0] not in "._" and (name := self._table_name(entry)):
                self._entries.setdefault(name.replace(".", "_"), []).append(entry)

    def table_names(self) -> list[str]:
        return sorted(self._entries)

    def path(self, name: str) -> str:
        """Return the path of a table's file or folder."""
        entries = self._entries.get(name)
        if not entries:
            raise MissingTableError([name], self.location)
        if len(entries) > 1:
            raise InvalidSourceError(
                f"{self.location} holds {name} twice: {', '.join(entries)}"
            )
        return f"{self.location}/{entries[0]}"

    def read(self, name: str) -> DataFrame:
        """Read a table and conform it to the warehouse schema."""
        path = self.path(name)
        entry = path.rpartition("/")[2].lower()
        if _CSV_PATTERN.fullmatch(entry):
            multi_line = name not in _SINGLE_LINE_TABLES
            return conform_to_schema(
                self.spark.read.csv(path, multiLine=multi_line, **_CSV_OPTIONS), name
            )
        if _UNSUPPORTED_FILE_PATTERN.fullmatch(
            entry
        ) and not _PARQUET_PATTERN.fullmatch(entry):
            raise InvalidSourceError(
                f"{path} is neither Parquet nor CSV that Spark can unpack"
            )
        return conform_to_schema(self.spark.read.parquet(path), name)

    def fingerprint(self, name: str) -> str:
        return files.fingerprint(self.spark, self.path(name))

    def _table_name(self, entry: str) -> str | None:
        lower_name = entry.lower()
        path = f"{self.location}/{entry}"
        if match := _CSV_PATTERN.fullmatch(lower_name) or _PARQUET_PATTERN.fullmatch(
            lower_name
        ):
            return match[1]
        if _UNSUPPORTED_FILE_PATTERN.fullmatch(lower_name) or files.is_folder(
            self.spark, path
        ):
            return lower_name
        log.info("%s in %s is no table", entry, self.location)
        return None
