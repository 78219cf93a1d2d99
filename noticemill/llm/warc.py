"""Read and write web archives (WARC 1.1) as seekable Zstandard bundles, indexed by record id.

An archive is a directory containing ``bundles/*.warc.zst`` and the Parquet table ``index``. Each task attempt
writes uniquely named bundles and returns their index rows, and Spark commits the rows of only one attempt.
The index therefore references only complete bundles; files orphaned by a lost executor are never read.
Tasks access the directory through Arrow's file systems: a mounted share, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from noticemill.llm.corpus import left_join_results, read_table, encode_utf8
from noticemill.llm.distribution import broadcast_if_small, materialize
from noticemill.llm.seekable_zstd import SeekableReader, SeekableWriter
from noticemill.operators.skew import HotKeys
from noticemill.session import new_scratch_path, get_shuffle_partitions
from noticemill.sinks.filesystem import FileSystem

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 1 << 30
# Number of consecutive frames assigned to a read task as one group.
FRAMES_PER_READ = 8

INDEX_SCHEMA = pa.schema(
    {"record_id": pa.string(), "page_id": pa.int64(), "bundle": pa.string()}
    | {"frame": pa.int32(), "offset": pa.int64(), "length": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
    }
    | {"refers_to": pa.int64(), "refers_to_record_id": pa.string()}
    | {
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_INDEX_ROWS_PER_BATCH = 10_000
_BLANK_LINE = b"\r\n\r\n"

Batches = Iterator[pa.RecordBatch]


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive and return its index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is the
    ``response``, and the others are ``revisit`` records that reference it and store no payload. Records are
    timestamped with ``captured_at``, which defaults to now. Fails if the archive already exists.

    Null html is written as an empty payload. A null or empty url becomes ``about:blank``, and whitespace,
    control and non-ASCII characters in a url are percent-encoded. Duplicate rows produce duplicate records
    with the same record id. A null id ranks lowest. Other columns are ignored.
    """
    spark = pages.sparkSession
    contents = pages.select(
        col("page_id").cast("long"),
        encode_utf8("url").alias("url"),
        encode_utf8("html").alias("payload"),
    )
    # Deduplicate on SHA-256, because the SHA-1 digest that the format calls for has known collisions.
    join_keys = {"page_id": col("page_id"), "payload_key": unhex(sha2("payload", 256))}
    eligible = contents.where(length("payload") >= min_revisit_bytes)
    revisits = _find_revisits(
        materialize(
            eligible.select(*(key.alias(name) for name, key in join_keys.items()))
        )
    )

    FileSystem(spark, path).make_folder(f"{path}/bundles")
    location = _get_bundles_uri(spark, path)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    write = partial(
        _write_bundles,
        location=location,
        date=date,
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
    )
    records = left_join_results(
        contents, join_keys, broadcast_if_small(revisits)
    ).select("row.*", "refers_to")
    records.mapInArrow(write, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{path}/index"
    )
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: each record's ``bundle`` and ``frame``, and its ``offset`` and ``length`` within the frame."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{path}/index")


def read_archive(
    spark: SparkSession, path: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records, optionally filtered to those whose ``record_id`` is in ``record_ids``.

    Only frames containing the selected records are read. Revisit records have a null ``payload``, but
    their ``payload_bytes`` and ``payload_digest`` still describe the full payload. A corrupt frame or
    a payload digest mismatch fails the job.
    """
    index = read_index(spark, path)
    if record_ids is not None:
        index = index.join(
            record_ids.select("record_id").distinct(), "record_id", "left_semi"
        )
    partitioned = index.repartition(
        get_shuffle_partitions(spark), "bundle", expr(f"frame div {FRAMES_PER_READ}")
    )
    read = partial(_read_frames, location=_get_bundles_uri(spark, path))
    return partitioned.sortWithinPartitions("bundle", "frame", "offset").mapInArrow(
        read, from_arrow_schema(RECORD_SCHEMA)
    )


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Archive all pages to a new directory on shared storage, then read back each page's record metadata."""
    path = new_scratch_path(spark)
    write_archive(read_table(spark, source, "pages"), path)
    return read_archive(spark, path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def _find_revisits(keys: DataFrame) -> DataFrame:
    payloads = keys.groupBy("payload_key").agg(
        F.max("page_id").alias("refers_to"), count("*").alias("pages")
    )
    joined = HotKeys(keys, ["payload_key"]).left_join(
        keys, "page_id", payloads.where("pages > 1").drop("pages")
    )
    return joined.where(
        "refers_to IS NOT NULL AND NOT page_id <=> refers_to"
    ).distinct()


def _get_bundles_uri(spark: SparkSession, path: str) -> str:
    uri = FileSystem(spark, path).uri(f"{path}/bundles")
    return f"s3{uri[3:]}" if uri.startswith("s3a:") else uri


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _write_bundles(
    batches: Batches, location: str, date: str, frame_bytes: int, bundle_bytes: int
) -> Batches:
    fs, bundles_dir = pyarrow.fs.FileSystem.from_uri(location)
    pages, index = _iter_rows(batches), []
    for first_page in pages:
        bundle_id = uuid.uuid4()
        name = f"{bundle_id.hex}.warc.zst"
        with fs.open_output_stream(f"{bundles_dir}/{name}", compression=None) as sink:
            writer = SeekableWriter(sink, frame_bytes)
            headers = {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
            writer.append(
                _serialize_record(
                    "warcinfo",
                    f"<{bundle_id.urn}>",
                    date,
                    headers,
                    b"format: WARC File Format 1.1\r\n",
                )
            )
            for page in chain([first_page], pages):
                record_id, record = _build_page_record(date=date, **page)
                frame, offset = writer.append(record)
                index.append(
                    dict(
                        zip(
                            INDEX_SCHEMA.names,
                            (
                                record_id,
                                page["page_id"],
                                name,
                                frame,
                                offset,
                                len(record),
                            ),
                        )
                    )
                )
                if len(index) == _INDEX_ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(index, INDEX_SCHEMA)
                    index = []
                if sink.tell() >= bundle_bytes:
                    break
            writer.finish()
    yield pa.RecordBatch.from_pylist(index, INDEX_SCHEMA)


def _read_frames(batches: Batches, location: str) -> Batches:
    fs, bundles_dir = pyarrow.fs.FileSystem.from_uri(location)
    for name, bundle_rows in groupby(_iter_rows(batches), itemgetter("bundle")):
        with fs.open_input_file(f"{bundles_dir}/{name}") as source:
            reader = SeekableReader(source)
            for frame_index, frame_rows in groupby(bundle_rows, itemgetter("frame")):
                frame = reader.frame(frame_index)
                records = [
                    _parse_record(frame[row["offset"] : row["offset"] + row["length"]])
                    for row in frame_rows
                ]
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _build_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:sha1:{digest}#{page_id}').urn}>"


def _serialize_record(
    record_type: str,
    record_id: str,
    date: str,
    headers: Mapping[str, object],
    block: bytes,
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **headers,
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])


def _build_page_record(
    page_id: int | None, url: bytes, payload: bytes, refers_to: int | None, date: str
) -> tuple[str, bytes]:
    digest = _compute_digest(payload)
    record_id = _build_record_id(page_id, digest)
    headers = {
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if refers_to is None:
        return record_id, _serialize_record(
            "response", record_id, date, headers, http + payload
        )
    headers |= {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _build_record_id(refers_to, digest),
        "Refers-To-Page-ID": refers_to,
        "WARC-Truncated": "length",
    }
    return record_id, _serialize_record("revisit", record_id, date, headers, http)


def _parse_record(record: bytes) -> dict:
    *header_blocks, payload = record.removesuffix(_BLANK_LINE).split(_BLANK_LINE, 2)
    warc, http = (
        dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])
        for block in header_blocks
    )
    size = int(http["Content-Length"])
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = warc["WARC-Type"] == "response"
    if is_response and (len(payload), _compute_digest(payload)) != (size, digest):
        raise ValueError(
            f"the payload of {warc['WARC-Record-ID']} contradicts its length or digest"
        )
    page_id, refers_to = (
        int(warc[name]) if name in warc else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "record_id": warc["WARC-Record-ID"],
        "page_id": page_id,
        "url": warc["WARC-Target-URI"],
        "record_type": warc["WARC-Type"],
        "refers_to": refers_to,
        "refers_to_record_id": warc.get("WARC-Refers-To"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }
