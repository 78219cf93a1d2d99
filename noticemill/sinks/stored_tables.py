"""Parquet tables written in numbered batches, so that retrying a write cannot duplicate rows.

Each batch has its own directory and becomes visible only once Spark writes its success marker.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from noticemill.operators.picks import get_latest_per_key
from noticemill.session import cached
from noticemill.sinks.filesystem import FileSystem

log = logging.getLogger(__name__)

# Write a full snapshot after this many change batches to keep reads cheap.
CHANGES_PER_SNAPSHOT = 16

COMPLETE_MARKER = "_SUCCESS"


def write_with_success_marker(rows: DataFrame, target_dir: str) -> None:
    """Write ``rows`` as Parquet with a ``_SUCCESS`` marker, even if the cluster disables success markers.

    Existing data stays in place until the new write completes, so a failed write causes no data loss.
    """
    fs = FileSystem(rows.sparkSession, target_dir)
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    if fs.is_folder(target_dir):
        with fs.staging_folder(beside=target_dir) as staging_dir:
            writer.parquet(f"{staging_dir}/rows")
            fs.supersede(target_dir, f"{staging_dir}/rows")
    else:
        writer.parquet(target_dir)
    log.info("wrote %s", target_dir)


class BatchTable:
    """An append-only table with one ``batch=<id>`` partition per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._files = FileSystem(spark, path)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those less than ``before``."""
        markers = self._files.glob(self._path, f"batch=*/{COMPLETE_MARKER}")
        batch_ids = (
            int(marker.removeprefix("batch=").partition("/")[0]) for marker in markers
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write ``rows`` as the given batch, replacing any earlier attempt."""
        write_with_success_marker(
            rows.selectExpr(*self._schema.names), self.folder(batch_id)
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(
            self.batches() if batch_ids is None else batch_ids
        ).drop("batch")

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        reader = self._spark.read.schema(
            StructType(list(self._schema)).add("batch", "long")
        )
        if batch_ids:
            reader = reader.option("basePath", self._path)
        return reader.parquet(*map(self.folder, batch_ids))

    def folder(self, batch_id: int) -> str:
        """Return the partition directory for a batch."""
        return f"{self._path}/batch={batch_id}"


class _VersionedTable:
    """A table stored as a full snapshot plus later change batches, sharing one version sequence.

    Each version is derived only from earlier versions, so rewriting it is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._snapshots = BatchTable(spark, f"{path}/snapshots", schema)
        self._changes = BatchTable(spark, f"{path}/changes", schema)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max(self._snapshots.batches() + self._changes.batches(), default=-1) + 1

    def _live_batches(self, before: int | None) -> tuple[list[int], list[int]]:
        snapshot_ids = self._snapshots.batches(before)[-1:]
        return snapshot_ids, [
            batch
            for batch in self._changes.batches(before)
            if batch > max(snapshot_ids, default=-1)
        ]

    def _snapshot_is_due(self, version: int) -> bool:
        return len(self._live_batches(before=version)[1]) >= CHANGES_PER_SNAPSHOT


class KeyedTable(_VersionedTable):
    """A versioned merge-on-read table with one row per key. Keys must not be null.

    An upsert writes only the changed rows, which readers merge into the latest snapshot. A row that
    fails the SQL predicate ``live`` is a tombstone that deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        live: str = "true",
    ):
        super().__init__(spark, path, schema)
        self._key = list(key)
        self._live = live

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the state ``before`` a version. Later versions do not affect the DataFrame."""
        snapshot_ids, change_ids = self._live_batches(before)
        if not change_ids:
            return self._snapshots.read(snapshot_ids)
        changes_df = self._changes.read_numbered(change_ids)
        if len(change_ids) > 1:
            changes_df = get_latest_per_key(changes_df, self._key, ["batch"])
        changes_df = changes_df.drop("batch")
        return (
            self._overlay(self._snapshots.read(snapshot_ids), changes_df)
            if snapshot_ids
            else changes_df.filter(self._live)
        )

    def replace(self, version: int, rows: DataFrame) -> None:
        """Replace the table contents by writing ``rows`` as a full snapshot."""
        self._snapshots.write(version, rows)

    def upsert(self, version: int, rows: DataFrame) -> None:
        """Upsert ``rows``, updating existing keys and inserting new ones."""
        if self._snapshot_is_due(version):
            with cached(rows):
                self.replace(version, self._overlay(self.read(before=version), rows))
        else:
            self._changes.write(version, rows)

    def _overlay(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = rows.join(changes_df, self._key, "left_anti")
        return unchanged_df.unionByName(changes_df.filter(self._live)).selectExpr(
            *rows.columns
        )


class CompactedTable(_VersionedTable):
    """An append-only table whose snapshots are built by applying ``compact`` to all accumulated rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        compact: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._compact = compact

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the state ``before`` a version."""
        snapshot_ids, change_ids = self._live_batches(before)
        appended_df = self._changes.read(change_ids)
        return (
            self._snapshots.read(snapshot_ids).union(appended_df)
            if snapshot_ids
            else appended_df
        )

    def append(self, version: int, rows: DataFrame) -> None:
        """Compact and append ``rows``."""
        if self._snapshot_is_due(version):
            self._snapshots.write(
                version, self._compact(self.read(before=version).unionByName(rows))
            )
        else:
            self._changes.write(version, self._compact(rows))
