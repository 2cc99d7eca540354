"""Readers for raw data: folders of Parquet or CSV tables, SQLite files and CSV deliveries."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from statmarts.runtime import files
from statmarts.runtime.session import run_concurrently
from statmarts.sources.folder import FolderSource
from statmarts.sources.sqlite import SQLITE_SUFFIXES, SqliteSource
from statmarts.storage.warehouse import CATALOG_FOLDER, Warehouse


class Source(Protocol):
    """A collection of named tables, conformed to the warehouse schema on read."""

    location: str

    def table_names(self) -> list[str]: ...

    def read(self, name: str) -> DataFrame: ...

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint that changes whenever the table may have changed."""


def open_source(spark: SparkSession, location: str) -> Source:
    """Open the source at ``location``: SQLite files (globs allowed), a warehouse or a folder."""
    if location.lower().endswith(SQLITE_SUFFIXES):
        return SqliteSource(spark, location)
    if files.exists(spark, f"{location}/{CATALOG_FOLDER}"):
        return Warehouse(spark, location)
    return FolderSource(spark, location)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source table, conformed to the warehouse schema."""
    return open_source(spark, location).read(name)


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Read several source tables concurrently and return them in the order of ``names``."""
    return run_concurrently(spark, open_source(spark, location).read, names)
