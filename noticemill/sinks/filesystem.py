"""File operations on any storage Spark can write to, using the Hadoop FileSystem API."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``.

    Attributes:
        is_mounted: Whether this is the local file system, which on a cluster implies a shared mount.
        can_concat: Whether it supports native file concatenation, as HDFS does by relinking blocks.
    """

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        hadoop_fs = self._path(path).getFileSystem(sc._jsc.hadoopConfiguration())
        self.is_mounted = hadoop_fs.getUri().getScheme() == "file"
        # The raw local file system bypasses checksum files, so delivered files can be edited manually.
        self._store = hadoop_fs.getRawFileSystem() if self.is_mounted else hadoop_fs
        self.can_concat = self._store.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )

    def mounted_path(self, path: str) -> str:
        """Return the local OS path for a path on a mounted file system."""
        return self._store.pathToFile(self._path(path)).getPath()

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI, for libraries that do not use Hadoop's defaults."""
        return self._store.makeQualified(self._path(path)).toUri().toASCIIString()

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._store.getFileStatus(self._path(path)).getLen()

    def modified(self, path: str) -> int:
        """Return the file's modification time in epoch milliseconds."""
        return self._store.getFileStatus(self._path(path)).getModificationTime()

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a regular file."""
        return self._store.isFile(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a directory."""
        return self._store.isDirectory(self._path(path))

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to ``directory``."""
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", directory)
        matches = self._store.globStatus(self._path(f"{escaped_dir}/{pattern}")) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._store.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. ``target`` must not already exist."""
        if not self._store.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot rename {source} to {target}")

    def supersede(self, target_dir: str, replacement_dir: str) -> None:
        """Replace ``target_dir`` with the fully written ``replacement_dir``.

        Output from an earlier run may already have been consumed, so it is archived for auditing
        in a sibling ``_superseded`` directory.
        """
        if self.is_folder(target_dir):
            parent, _, name = target_dir.rpartition("/")
            self.make_folder(f"{parent}/_superseded")
            self.rename(target_dir, f"{parent}/_superseded/{name}-{uuid.uuid4().hex}")
        self.rename(replacement_dir, target_dir)

    def concat(self, parts: Sequence[str], target: str) -> None:
        """Concatenate ``parts`` in order into a new ``target``, first moving them to its directory as HDFS requires."""
        self._store.create(self._path(target), False).close()
        moved_paths = self._gateway.new_array(self._path, len(parts))
        for index, part in enumerate(parts):
            self.rename(part, f"{target}-{index}")
            moved_paths[index] = self._path(f"{target}-{index}")
        self._store.concat(self._path(target), moved_paths)

    @contextmanager
    def staging_folder(self, beside: str) -> Iterator[str]:
        """Yield a new, hidden staging directory next to the path ``beside``, and delete it on exit."""
        staging_dir = f"{beside.rpartition('/')[0]}/_staging-{uuid.uuid4().hex}"
        self.make_folder(staging_dir)
        try:
            yield staging_dir
        finally:
            self._store.delete(self._path(staging_dir), True)
