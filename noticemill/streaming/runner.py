"""Shared streaming utilities for reading source tables as file streams and processing all available data."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr

from noticemill.session import (
    STATE_STORE_OPTIONS,
    default_options,
    get_shuffle_partitions,
)
from noticemill.settings import Settings
from noticemill.sinks.filesystem import FileSystem
from noticemill.sinks.stored_tables import BatchTable
from noticemill.sinks.workspace import Workspace
from noticemill.sources.schemas import get_schema_ddl
from noticemill.sources.tables import Sources

# Target number of micro-batches for a backlog. More are used if a batch would exceed the file limit.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
# Approximate minimum split size when a single-file table is split into one file per micro-batch and task.
MIN_SPLIT_BYTES = 2 * 2**20


class StreamRun:
    """A single run of the streaming job ``name``, with its sources, output directory and checkpoint."""

    def __init__(self, name: str, spark: SparkSession, source: str, settings: Settings):
        self.sources = Sources(spark, source)
        self.workspace = Workspace(spark, settings.output_dir)
        self._spark = spark
        self._path = self.workspace.stream_path(name)

    def arrivals(self, table: str) -> DataFrame:
        """Read a source table as a streaming DataFrame. Directory sources are monitored in place."""
        input_path = self.sources.path(table)
        schema = get_schema_ddl(table)
        if FileSystem(self._spark, input_path).is_file(input_path):
            input_path = self._as_folder(table)
        num_files = len(
            self._spark.read.schema(schema).parquet(input_path).inputFiles()
        )
        if num_files:
            self.sources.check([table])
        files_per_batch = min(
            max(ceil(num_files / BACKLOG_BATCHES), 1), MAX_FILES_PER_BATCH
        )
        return (
            self._spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(input_path)
        )

    def drain(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Process all available data, passing each micro-batch's new or updated rows to ``process_batch``.

        After a restart, the uncommitted batch is replayed with the same rows and batch id, so ``process_batch``
        must key its writes on that id to be idempotent.
        """
        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        with default_options(self._spark, STATE_STORE_OPTIONS):
            query = (
                writer.option("checkpointLocation", f"{self._path}/checkpoint")
                .trigger(availableNow=True)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _as_folder(self, table: str) -> str:
        """Split each version of a single-file table into a staging directory, as file streams require a directory.

        Rows unchanged from the previous version are redelivered, which every streaming job tolerates.
        """
        source_path = self.sources.path(table)
        staging_dir = f"{self._path}/{table}"
        fs = FileSystem(self._spark, source_path)
        staging_table = BatchTable(self._spark, staging_dir, get_schema_ddl(table))
        version = fs.modified(source_path)
        if version not in staging_table.batches():
            num_tasks = min(
                ceil(fs.size(source_path) / MIN_SPLIT_BYTES / BACKLOG_BATCHES),
                get_shuffle_partitions(self._spark),
            )
            staging_table.write(
                version, self.sources[table].repartition(num_tasks * BACKLOG_BATCHES)
            )
        return f"{staging_dir}/batch=*"


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    A streaming ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial
    aggregation combines duplicates before the shuffle. The batch timestamp, which Spark preserves across
    restarts, distinguishes new rows from previously seen ones.
    """
    return (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )
