"""Concatenate part files into one file without routing all the data through a single task."""

import os
import shutil
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import SparkSession

from noticemill.sinks.filesystem import FileSystem

COPY_BUFFER_BYTES = 8 * 2**20


def can_join(fs: FileSystem) -> bool:
    """Return whether ``fs`` supports :func:`concat_part_files`. Object stores lack native concat and random writes."""
    return fs.can_concat or fs.is_mounted


def concat_part_files(
    spark: SparkSession, fs: FileSystem, parts_by_target: Mapping[str, Sequence[str]]
) -> None:
    """Create each target file by concatenating its part files in order."""
    # Hadoop also supports concat on mounted file systems, but would copy all the data through the driver.
    if not fs.is_mounted:
        for target, parts in parts_by_target.items():
            fs.concat(parts, target)
    elif parts_by_target:
        _copy_parts_at_offsets(spark, fs, parts_by_target)


def _copy_parts_at_offsets(
    spark: SparkSession, fs: FileSystem, parts_by_target: Mapping[str, Sequence[str]]
) -> None:
    """Create each target at its final size on a shared mount, then copy the parts to their offsets in parallel.

    Task retries are idempotent: they write the same bytes at the same offset.
    """
    copy_specs = []
    for target, parts in parts_by_target.items():
        target_path, part_paths = fs.mounted_path(target), [
            fs.mounted_path(part) for part in parts
        ]
        *offsets, total_size = accumulate(map(os.path.getsize, part_paths), initial=0)
        with open(target_path, "xb") as target_file:
            target_file.truncate(total_size)
        copy_specs += [
            {"part": part, "whole": target_path, "offset": offset}
            for part, offset in zip(part_paths, offsets)
        ]

    # Nested so that it is pickled by value and executors do not need this package installed.
    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for spec in batch.to_pylist():
                with open(spec["part"], "rb") as src, open(
                    os.open(spec["whole"], os.O_WRONLY), "wb"
                ) as dst:
                    dst.seek(spec["offset"])
                    shutil.copyfileobj(src, dst, COPY_BUFFER_BYTES)
                    dst.flush()
                    os.fsync(dst.fileno())
            yield batch

    specs_df = spark.createDataFrame(pa.Table.from_pylist(copy_specs))
    specs_df.mapInArrow(copy_parts, specs_df.schema).write.format("noop").mode(
        "overwrite"
    ).save()
