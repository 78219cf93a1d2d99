"""Write delimited text files with the exact names that external consumers expect.

Spark writes the records to a staging directory. Large files are split into part files written in
parallel, so a file with a third of the records uses a third of the cluster. The parts are read back,
validated and concatenated. Finally, the directory is renamed into place, so readers see either all
of a run's files or none. Only each file's name, record count and checksum are collected to the driver.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, pmod, replace, xxhash64

from noticemill.errors import MismatchError
from noticemill.functions.text import percent_decode
from noticemill.session import get_shuffle_partitions
from noticemill.sinks.filesystem import FileSystem
from noticemill.sinks.joining import can_join, concat_part_files

log = logging.getLogger(__name__)

# Size parts at a quarter of an average task to limit hash partitioning skew, with a minimum to avoid tiny files.
PARTS_PER_TASK = 4
MIN_PART_RECORDS = 20_000

# Path separators and characters that file systems reject.
UNSAFE_FILENAME_CHARS = "/\\:\0"


def escape_file_name(name: Column) -> Column:
    """Percent-encode ``UNSAFE_FILENAME_CHARS`` and the percent sign in a file name, e.g. ``/`` as ``%2F``."""
    return _percent_encode(name, f"%{UNSAFE_FILENAME_CHARS}")


def _percent_encode(name: Column, characters: str) -> Column:
    for character in characters:
        name = replace(name, lit(character), lit(quote(character, safe="")))
    return name


@dataclass(frozen=True)
class FileLayout:
    """A file's column-to-header mapping and delimiter.

    Fields containing the delimiter, a quote or a line break are quoted, with embedded quotes doubled.
    """

    headings: Mapping[str, str]
    separator: str = ","

    @property
    def csv_options(self) -> dict[str, object]:
        """Spark CSV options that preserve values on both read and write."""
        return {
            "sep": self.separator,
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            "emptyValue": "",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


@dataclass(frozen=True)
class FileSet:
    """The files to write to one output directory.

    Attributes:
        records: DataFrame with the layout and ``identity`` columns. Unless ``single_name`` is set,
            ``file_name`` (escaped with :func:`escape_file_name`) gives each record's output file.
            It is evaluated twice, so it should come from a saved table.
        identity: Non-null columns that uniquely identify a record within a file. They keep the
            record order deterministic across retries.
        single_name: File name for single-file output. The file is written even if there are no records.
    """

    folder: str
    layout: FileLayout
    records: DataFrame
    identity: Sequence[str]
    single_name: str | None = None


class FileDigest(NamedTuple):
    """A file's record count and order-independent checksum."""

    records: int
    checksum: int


class StagedFiles:
    """Two-phase writer for a file set: write to a staging directory, then publish."""

    def __init__(self, file_set: FileSet, fs: FileSystem, staging_dir: str):
        self._set = file_set
        self._spark = file_set.records.sparkSession
        self._files = fs
        self._parts = f"{staging_dir}/parts"
        self._assembled = f"{staging_dir}/files"
        self._counts: dict[str, int] = {}

    def write(self) -> dict[str, int]:
        """Write all part files to the staging directory and return the record count per file.

        Reads the parts back and raises if their counts or checksums differ from the input.
        """
        name = self._set.single_name
        # Prevent path traversal by unescaped names. This is a no-op for names that are already escaped.
        records_df = self._set.records.withColumn(
            "file_name",
            _percent_encode(
                lit(name) if name else col("file_name"), UNSAFE_FILENAME_CHARS
            ),
        )
        expected = self._tallies(records_df)
        self._counts = ({name: 0} if name else {}) | {
            file: digest.records for file, digest in expected.items()
        }
        if self._counts:
            self._write_parts(records_df)
            validate_files(expected, self._tallies(self._read_parts(), header_rows=1))
        return self._counts

    def publish(self) -> None:
        """Concatenate the part files and move the results into place, replacing any earlier output."""
        self._files.make_folder(self._assembled)
        parts_by_target = {}
        for name, parts in self._parts_by_file().items():
            if len(parts) == 1:
                self._files.rename(parts[0], f"{self._assembled}/{name}")
            else:
                parts_by_target[f"{self._assembled}/{name}"] = parts
        concat_part_files(self._spark, self._files, parts_by_target)
        self._files.supersede(self._set.folder, self._assembled)
        log.info(
            "%s holds %d records in %d files",
            self._set.folder,
            sum(self._counts.values()),
            len(self._counts),
        )

    def _tallies(self, rows: DataFrame, header_rows: int = 0) -> dict[str, FileDigest]:
        """Compute a digest per ``file_name``, excluding ``header_rows`` and omitting header-only files."""
        headers = self._set.layout.headings
        fields_sql = ", ".join(f"coalesce(string({column}), '')" for column in headers)
        # Ignore a leading BOM: CSV readers skip it at the start of a part, but the concatenated file keeps it.
        line = expr(f"trim(LEADING '\ufeff' FROM concat_ws('|', {fields_sql}))")
        header_line = lit("|".join(headers.values()))
        digests_df = rows.groupBy("file_name").agg(
            F.count("*") - header_rows,
            F.sum(F.hash(line).cast("decimal(18)")) - F.hash(header_line) * header_rows,
        )
        return {
            name: FileDigest(count, int(checksum))
            for name, count, checksum in digests_df.collect()
            if count
        }

    def _write_parts(self, df: DataFrame) -> None:
        lines_df = self._body(df).unionByName(self._headers(), allowMissingColumns=True)
        num_tasks = min(
            get_shuffle_partitions(self._spark), sum(self._part_counts().values())
        )
        writer = (
            lines_df.repartition(num_tasks, "part")
            .sortWithinPartitions("part", "position")
            .drop("position")
            .write
        )
        writer.partitionBy("part").csv(
            self._parts, lineSep="\n", **self._set.layout.csv_options
        )

    def _read_parts(self) -> DataFrame:
        layout = self._set.layout
        schema = ", ".join(f"{column} string" for column in (*layout.headings, "part"))
        lines_df = self._spark.read.csv(
            self._parts, schema, multiLine=True, lineSep="\n", **layout.csv_options
        )
        return lines_df.withColumn(
            "file_name", expr("substr(part, instr(part, '-') + 1)")
        )

    def _part_counts(self) -> dict[str, int]:
        if not can_join(self._files):
            return dict.fromkeys(self._counts, 1)
        target_num_parts = PARTS_PER_TASK * get_shuffle_partitions(self._spark)
        records_per_part = max(
            sum(self._counts.values()) / target_num_parts, MIN_PART_RECORDS
        )
        return {
            name: max(ceil(count / records_per_part), 1)
            for name, count in self._counts.items()
        }

    def _body(self, df: DataFrame) -> DataFrame:
        """Cast the layout columns to strings and add ``part`` (``<index>-<file name>``) and sort key ``position``."""
        # The lookup stays small: at most PARTS_PER_TASK files per task are large enough to be split.
        large_files = [
            {"file_name": name, "parts": count}
            for name, count in self._part_counts().items()
            if count > 1
        ]
        part_index = lit(0)
        if large_files:
            df = df.join(
                self._spark.createDataFrame(pa.Table.from_pylist(large_files)),
                "file_name",
                "left",
            )
            part_index = pmod(xxhash64(*self._set.identity), expr("coalesce(parts, 1)"))
        return df.withColumn(
            "part", concat_ws("-", part_index, "file_name")
        ).selectExpr(
            "part",
            f"struct({', '.join(self._set.identity)}) AS position",
            *(f"string({column}) AS {column}" for column in self._set.layout.headings),
        )

    def _headers(self) -> DataFrame:
        """Build a header row for the first part of each file. It has no ``position``, so it sorts first."""
        headers = {
            column: [header] * len(self._counts)
            for column, header in self._set.layout.headings.items()
        }
        return self._spark.createDataFrame(
            pa.table({"part": [f"0-{name}" for name in self._counts], **headers})
        )

    def _parts_by_file(self) -> dict[str, list[str]]:
        """Return each file's part paths in order, decoding the partition directory names that Spark escapes."""
        indexed_parts = defaultdict(list)
        for path in self._files.glob(self._parts, "part=*/part-*"):
            part_index, _, name = (
                unquote(path.partition("/")[0]).removeprefix("part=").partition("-")
            )
            indexed_parts[name].append((int(part_index), f"{self._parts}/{path}"))
        return {
            name: [path for _, path in sorted(parts)]
            for name, parts in indexed_parts.items()
        }


def validate_files(
    expected: Mapping[str, object], actual: Mapping[str, object]
) -> None:
    """Raise ``MismatchError`` if any file's record count or digest differs from the expected value."""
    mismatches = [
        f"{name} holds {actual.get(name, 'nothing')} instead of {expected.get(name, 'nothing')}"
        for name in sorted({*expected, *actual})
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise MismatchError("; ".join(mismatches))


@contextmanager
def staged(file_set: FileSet) -> Iterator[StagedFiles]:
    """Yield a :class:`StagedFiles` backed by a temporary staging directory next to the output directory."""
    fs = FileSystem(file_set.records.sparkSession, file_set.folder)
    with fs.staging_folder(beside=file_set.folder) as staging_dir:
        yield StagedFiles(file_set, fs, staging_dir)


def write_files(file_set: FileSet) -> None:
    """Write, validate and publish a file set."""
    with staged(file_set) as staged_files:
        staged_files.write()
        staged_files.publish()


def read_files(spark: SparkSession, folder: str, layout: FileLayout) -> DataFrame:
    """Read the files in ``folder`` and add a ``file_name`` column. Empty fields become empty strings.

    The read fails if a file's header does not match the layout, which catches reordered columns.
    Fields may contain line breaks, so files are not splittable. This is acceptable for manually edited files.
    """
    schema = ", ".join(f"`{header}` string" for header in layout.headings.values())
    df = spark.read.csv(
        folder,
        schema,
        header=True,
        enforceSchema=False,
        multiLine=True,
        **layout.csv_options,
    )
    return (
        df.select(percent_decode("_metadata.file_name"), "*")
        .toDF("file_name", *layout.headings)
        .fillna("")
    )
