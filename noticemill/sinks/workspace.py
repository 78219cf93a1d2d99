"""Output directory layout for a campaign."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from noticemill.errors import JobError
from noticemill.session import new_scratch_path
from noticemill.sinks.filesystem import FileSystem
from noticemill.sinks.stored_tables import (
    COMPLETE_MARKER,
    BatchTable,
    KeyedTable,
    write_with_success_marker,
)


class Workspace:
    """Root directory for job output: ``tables/<name>``, ``files/<kind>/<yyyyMMdd>`` and ``streams/<name>``.

    ``root`` defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)

    def table_path(self, name: str) -> str:
        """Return the directory for a table."""
        return f"{self.root}/tables/{name}"

    def file_folder(self, kind: str, file_date: date) -> str:
        """Return the directory for files of the given kind and date."""
        return f"{self.root}/files/{kind}/{file_date:%Y%m%d}"

    def file_days(self, kind: str) -> set[date]:
        """Return the dates for which files of the given kind have been published."""
        date_dirs = FileSystem(self.spark, self.root).glob(
            f"{self.root}/files/{kind}", "[0-9]" * 8
        )
        return set(map(date.fromisoformat, date_dirs))

    def stream_path(self, name: str) -> str:
        """Return the checkpoint directory for a stream."""
        return f"{self.root}/streams/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as a table, replacing any earlier version, and return the saved table."""
        write_with_success_marker(df, self.table_path(name))
        return self.spark.read.schema(df.schema).parquet(self.table_path(name))

    def load(self, name: str) -> DataFrame:
        """Load a previously saved table, raising ``JobError`` if it is missing or incomplete."""
        path = self.table_path(name)
        if not FileSystem(self.spark, path).glob(path, COMPLETE_MARKER):
            raise JobError(f"no complete table {name} is saved in {self.root}")
        return self.spark.read.parquet(path)

    def batch_table(self, name: str, schema: StructType | str) -> BatchTable:
        """Open an append-only table, which need not exist yet."""
        return BatchTable(self.spark, self.table_path(name), schema)

    def keyed_table(
        self,
        name: str,
        schema: StructType | str,
        key: Sequence[str],
        live: str = "true",
    ) -> KeyedTable:
        """Open a table that supports upserts, which need not exist yet."""
        return KeyedTable(self.spark, self.table_path(name), schema, key, live)
