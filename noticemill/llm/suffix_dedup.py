"""Exact substring deduplication across documents, using a depth-limited radix sort of all suffixes.

Suffixes are sorted by their first ``window`` bytes only, so groups of equal suffixes are exactly the
repeated windows. The first passes are shuffles: each partitions the suffixes by one more digit of their
signature (see :mod:`suffix_fragments`) until a bucket fits in a task. The task then runs the remaining
passes on the raw bytes. Hashes determine only partitioning, never whether two suffixes match.

Skew from frequent text is mitigated in three ways. Each pass deduplicates locally, recording the
duplicates and forwarding one copy. Frequent n-grams are avoided as signatures. A bucket that is still
oversized is streamed into smaller buckets instead of being sorted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from noticemill.llm.arrays import byte_view, sizes_to_offsets
from noticemill.llm.corpus import (
    left_join_results,
    read_table,
    encode_utf8,
    unpack_with_text,
)
from noticemill.llm.distribution import materialize
from noticemill.llm.suffix_fragments import (
    DOC_ID,
    NGRAM_BIN_BITS,
    NUM_LOCATION_COLUMNS,
    SIGNATURE,
    START,
    SUFFIXES,
    VERSION,
    Fragmenter,
    Fragments,
    batch_fragments,
    to_ngram_bins,
    hash_ngrams,
    find_repeated_runs,
    group_rows_by_digit,
)
from noticemill.session import get_shuffle_partitions

WINDOW = 50
BUCKET_BYTES = 8 << 20
# A pass partitions a few megabytes at a time. Capping the fan-out keeps its blocks large enough to compress well.
MAX_FAN_OUT = 512
# Buckets are hash-partitioned across tasks, so they must outnumber the tasks to keep most tasks busy.
MIN_BUCKETS_PER_TASK = 2
# A bucket still oversized after this many refinements holds a single window repeated within individual documents.
MAX_REFINEMENTS = 4
REFINEMENT_FAN_OUT = 128
# Each task partitions locally by the last signature digit, into chunks that fit in the CPU cache.
LOCAL_FAN_OUT = 64
# Amount of text sampled to identify frequent n-grams.
STEERING_SAMPLE_BYTES = 16 << 20

# A pass emits two kinds of rows: fragment blocks for the next pass, and byte ranges found to be repeated.
_PASS_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "places": pa.binary(), "texts": pa.binary()}
    | {
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "start": pa.int32(),
        "size": pa.int32(),
    }
)
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_RESULT_TYPE = pa.struct({"spans": pa.list_(_SPAN), "kept": pa.binary()})

Batches = Iterator[pa.RecordBatch]


def find_repeats(
    docs: DataFrame, window: int = WINDOW, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Find all bytes covered by a ``window``-byte substring that also occurs in a document with a lower id.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_bytes``, ``spans`` (the maximal
    repeated spans, as half-open UTF-8 byte ranges) and ``kept`` (the remaining bytes).

    Substrings are matched against the original input and never cross document boundaries. Repeats within a
    single document are retained. Null text is treated as empty. Rows that share an id are not deduplicated
    against each other, and rows with a null id are excluded from matching. Other columns are ignored. A task
    holds about twice ``bucket_bytes`` of text in memory at a time, or one document if that is larger.
    """
    with_ranges = _with_repeated_ranges(
        docs.select("doc_id", "text"), window, bucket_bytes
    )
    n_bytes = octet_length(encode_utf8("row.text")).cast("long").alias("n_bytes")
    deduplicated = with_ranges.select(
        "row.doc_id",
        n_bytes,
        _remove_repeated_spans(whole_characters=False).alias("cut"),
    )
    return deduplicated.select("doc_id", "n_bytes", "cut.*")


def remove_repeats(
    docs: DataFrame, window: int = WINDOW, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, preserving all rows and columns of ``docs``.

    A character is removed if any of its bytes is, so the text remains valid UTF-8. Null text stays null.
    """
    with_ranges = _with_repeated_ranges(docs, window, bucket_bytes)
    deduplicated_text = _remove_repeated_spans(whole_characters=True)["kept"].cast(
        "string"
    )
    return unpack_with_text(
        with_ranges, when(col("row.text").isNotNull(), deduplicated_text)
    )


def repeated_text_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's byte count in matches of 50+ bytes with earlier documents, and a hash of the rest."""
    return find_repeats(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _with_repeated_ranges(docs: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Add a ``found`` column of repeated byte ranges (unordered, may overlap), packed as start << 32 | size."""
    if window < 1:
        raise ValueError("the window must be at least one byte")
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64("text")
    eligible_docs = docs.where(doc_id.isNotNull() & (octet_length("text") >= window))
    stats_by_id = eligible_docs.groupBy(doc_id).agg(
        F.sum(octet_length("text")).alias("size"),
        (F.min(text_hash) < F.max(text_hash)).alias("ambiguous"),
    )
    total_bytes, has_ambiguous_ids = stats_by_id.selectExpr(
        "coalesce(sum(size), 1)", "bool_or(ambiguous)"
    ).first()
    # Ranges are joined back by id. The join key needs the text hash only if different texts share an id.
    join_keys = {
        "doc_id": doc_id,
        "version": text_hash if has_ambiguous_ids else lit(0).cast("long"),
    }
    texts = eligible_docs.select(
        *(key.alias(name) for name, key in join_keys.items()),
        encode_utf8("text").alias("data"),
    )

    ranges_by_doc = _find_repeated_ranges(
        texts, total_bytes, window, bucket_bytes
    ).groupBy(*join_keys)
    return left_join_results(
        docs,
        join_keys,
        ranges_by_doc.agg(
            expr("collect_set(shiftleft(bigint(start), 32) | size) AS found")
        ),
    )


def _find_repeated_ranges(
    texts: DataFrame, total_bytes: int, window: int, bucket_bytes: int
) -> DataFrame:
    ngram_size = max(window // 3, 1)
    cutter = Fragmenter(
        window, ngram_size, _find_frequent_ngrams(texts, total_bytes, ngram_size)
    )
    fragment_bytes = total_bytes * (1 + 2 * (window - 1) / (window - ngram_size + 2))
    num_buckets = estimate_num_buckets(
        fragment_bytes, bucket_bytes, get_shuffle_partitions(texts.sparkSession)
    )
    # Shuffle files from all passes are on disk at once. Sort one shard of the suffixes at a time to compensate.
    num_shards = len(plan_fan_outs(num_buckets))
    fan_outs = plan_fan_outs(num_buckets / num_shards)
    limit = 2 * bucket_bytes

    # Every pass reads in a deterministic order, so a retried task emits exactly the same output as its first attempt.
    sorted_texts = texts.sortWithinPartitions("doc_id", "version")
    range_dfs = []
    for shard in range(num_shards):
        shard_cutter = replace(cutter, share=shard, shares=num_shards)
        first_pass = partial(
            _fragment_and_partition, cutter=shard_cutter, fan_outs=fan_outs, limit=limit
        )
        first_pass_df = sorted_texts.mapInArrow(
            first_pass, from_arrow_schema(_PASS_SCHEMA)
        )
        range_dfs += _run_remaining_passes(first_pass_df, cutter, fan_outs, limit)
    return reduce(DataFrame.union, range_dfs)


def _run_remaining_passes(
    rows: DataFrame, cutter: Fragmenter, fan_outs: Sequence[int], limit: int
) -> Iterator[DataFrame]:
    """Finish the sort after the first pass, yielding materialized DataFrames of repeated ranges."""
    for pass_index in range(1, len(fan_outs)):
        # A bucket that is only being partitioned further can be salted across several tasks.
        num_salts = math.ceil(
            4
            * get_shuffle_partitions(rows.sparkSession)
            / math.prod(fan_outs[:pass_index])
        )
        rows = _run_next_pass(
            rows,
            cutter.window,
            partial(_radix_partition, fan_outs=fan_outs[pass_index:], limit=limit),
            num_salts,
        )

    for refinements_left in range(MAX_REFINEMENTS, -1, -1):
        cutter = cutter.finer()
        sort_bucket = partial(
            _sort_or_refine,
            cutter=cutter,
            limit=limit if refinements_left else math.inf,
        )
        pass_df = materialize(_run_next_pass(rows, cutter.window, sort_bucket))
        yield pass_df.where("bucket IS NULL")
        rows = pass_df.where("bucket IS NOT NULL")
        if rows.isEmpty():
            return


def estimate_num_buckets(
    fragment_bytes: float, bucket_bytes: int, num_tasks: int
) -> float:
    """Estimate the bucket count needed to fit each bucket in a task and, without an extra pass, keep tasks busy."""
    return max(
        fragment_bytes / bucket_bytes,
        min(MIN_BUCKETS_PER_TASK * num_tasks, MAX_FAN_OUT),
    )


def plan_fan_outs(num_buckets: float) -> list[int]:
    """Return per-pass fan-outs that produce at least ``num_buckets`` buckets in the fewest passes."""
    num_passes = max(math.ceil(math.log(max(num_buckets, 1), MAX_FAN_OUT)), 1)
    return [math.ceil(max(num_buckets, 1) ** (1 / num_passes))] * num_passes


def _find_frequent_ngrams(
    texts: DataFrame, total_bytes: int, ngram_size: int
) -> np.ndarray:
    """Return a boolean mask of the n-gram hash bins that are frequent in a sample of fixed expected size."""

    def find_frequent_bins(batches: Batches) -> Batches:
        counts = np.zeros(1 << NGRAM_BIN_BITS, np.int64)
        for batch in batches:
            data, _ = byte_view(batch["data"])
            for chunk in np.array_split(data, len(data) // len(counts) + 1):
                counts += np.bincount(
                    to_ngram_bins(hash_ngrams(chunk, ngram_size)), minlength=len(counts)
                )
        yield pa.record_batch({"cell": np.flatnonzero(counts > 2 * counts.mean() + 16)})

    sample = texts.sample(
        fraction=min(STEERING_SAMPLE_BYTES / total_bytes, 1.0), seed=0
    ).repartition(1)
    is_frequent = np.zeros(1 << NGRAM_BIN_BITS, bool)
    is_frequent[
        sample.mapInArrow(find_frequent_bins, "cell long").toArrow()["cell"].to_numpy()
    ] = True
    return is_frequent


def _run_next_pass(
    rows: DataFrame,
    window: int,
    process_bucket: Callable[[int, Iterator[Fragments]], Batches],
    num_salts: int = 1,
) -> DataFrame:
    """Shuffle blocks by bucket and apply ``process_bucket`` to each bucket. Existing range rows pass through."""

    def process_partition(batches: Batches) -> Batches:
        for bucket, items in groupby(
            _iter_ranges_and_blocks(batches, window), itemgetter(0)
        ):
            contents = map(itemgetter(1), items)
            yield from contents if bucket is None else process_bucket(bucket, contents)

    salt = coalesce("doc_id", pmod(xxhash64("places"), lit(num_salts)))
    shuffled = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), "bucket", salt
    )
    return shuffled.sortWithinPartitions("bucket", "places").mapInArrow(
        process_partition, rows.schema
    )


def _iter_ranges_and_blocks(
    batches: Batches, window: int
) -> Iterator[tuple[int | None, pa.RecordBatch | Fragments]]:
    for batch in batches:
        num_ranges = batch["bucket"].null_count
        if num_ranges:
            yield None, batch.slice(0, num_ranges)
        for bucket, locations, texts in zip(
            *batch.slice(num_ranges).select(["bucket", "places", "texts"])
        ):
            yield bucket.as_py(), Fragments.unpack(
                locations.as_py(), texts.as_py(), window
            )


def _fragment_and_partition(
    batches: Batches, cutter: Fragmenter, fan_outs: Sequence[int], limit: int
) -> Batches:
    def iter_fragments() -> Iterator[Fragments]:
        for batch in batches:
            text_locations = np.zeros((len(batch), NUM_LOCATION_COLUMNS), np.int64)
            text_locations[:, DOC_ID], text_locations[:, VERSION] = (
                batch["doc_id"].to_numpy(),
                batch["version"].to_numpy(),
            )
            yield from cutter.cut(*byte_view(batch["data"]), text_locations)

    return _radix_partition(0, iter_fragments(), fan_outs, limit)


def _radix_partition(
    bucket: int, pieces: Iterable[Fragments], fan_outs: Sequence[int], limit: float
) -> Batches:
    """Run one radix pass, partitioning a bucket by the next signature digit in chunks of about ``limit`` bytes."""
    return chain.from_iterable(
        map(partial(_partition_chunk, bucket, fan_outs), batch_fragments(pieces, limit))
    )


def _partition_chunk(
    bucket: int, fan_outs: Sequence[int], load: Fragments
) -> list[pa.RecordBatch]:
    """Return ranges for fragments duplicating an earlier document's in this chunk, and the rest as per-digit blocks."""
    remaining_digits = load.places[:, SIGNATURE] % (math.prod(fan_outs) * LOCAL_FAN_OUT)
    load.places[:, SIGNATURE], digits = np.divmod(remaining_digits, fan_outs[0])
    compressor = zstandard.ZstdCompressor(level=2)
    is_duplicate = np.zeros(len(digits), bool)
    blocks = []
    for digit, rows in group_rows_by_digit(digits):
        partition = load.take(rows)
        canonical_rows = partition.first_copies()
        locations = partition.places[:, : START + 1]
        canonical_locations = partition.places[canonical_rows, : START + 1]
        is_duplicate[rows] = locations[:, DOC_ID] > canonical_locations[:, DOC_ID]
        is_repeated_input = (locations == canonical_locations).all(axis=1) & (
            canonical_rows != np.arange(len(rows))
        )
        forwarded = partition.take(
            np.flatnonzero(~is_duplicate[rows] & ~is_repeated_input)
        )
        blocks.append((bucket * fan_outs[0] + digit, *forwarded.pack(compressor)))
    buckets, packed_locations, packed_texts = zip(*blocks)
    return [
        _runs_to_ranges(load.places[is_duplicate], load.window),
        _build_pass_batch(bucket=buckets, places=packed_locations, texts=packed_texts),
    ]


def _sort_or_refine(
    bucket: int, blocks: Iterator[Fragments], cutter: Fragmenter, limit: float
) -> Batches:
    chunks = batch_fragments(blocks, limit)
    first_chunks = list(islice(chunks, 2))
    if len(first_chunks) > 1:
        refined_fragments = chain.from_iterable(
            map(cutter.recut, chain(first_chunks, chunks))
        )
        yield from _radix_partition(
            bucket, refined_fragments, [REFINEMENT_FAN_OUT], limit
        )
    else:
        (fragments,) = first_chunks
        runs = [
            find_repeated_runs(fragments.take(rows))
            for _, rows in group_rows_by_digit(fragments.places[:, SIGNATURE])
        ]
        yield _runs_to_ranges(np.vstack(runs), fragments.window)


def _runs_to_ranges(runs: np.ndarray, window: int) -> pa.RecordBatch:
    """Convert runs of repeated suffixes to byte ranges, merging consecutive runs that are contiguous."""
    starts = runs[:, START]
    ends = runs[:, START] + runs[:, SUFFIXES]
    is_start = np.ones(len(runs), bool)
    is_start[1:] = (starts[1:] != ends[:-1]) | np.diff(
        runs[:, [DOC_ID, VERSION]], axis=0
    ).any(axis=1)
    sizes = ends[np.roll(is_start, -1)] - starts[is_start] + window - 1
    return _build_pass_batch(
        doc_id=runs[is_start, DOC_ID],
        version=runs[is_start, VERSION],
        start=starts[is_start],
        size=sizes,
    )


def _build_pass_batch(**columns: Sequence) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    arrays = [
        (
            pa.array(columns[field.name], field.type)
            if field.name in columns
            else pa.nulls(num_rows, field.type)
        )
        for field in _PASS_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_PASS_SCHEMA)


def _remove_repeated_spans(whole_characters: bool) -> Column:
    """Merge the ranges in ``found`` and return a struct of the merged ``spans`` and the remaining bytes, ``kept``."""

    @arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        data, offsets = byte_view(texts)
        text_indices = ranges.value_parent_indices().to_numpy()
        packed_ranges = ranges.flatten().to_numpy()
        # Leave a one-byte gap between texts so that spans from different texts are never merged.
        base_offsets = offsets[:-1] + np.arange(len(texts))
        starts = base_offsets[text_indices] + (packed_ranges >> 32)
        starts, ends = np.sort(starts), np.sort(starts + (packed_ranges & 0xFFFFFFFF))
        is_start = np.append(True, starts[1:] > ends[:-1])[: len(starts)]
        text_indices = text_indices[is_start]
        starts, ends = (
            starts[is_start] - base_offsets[text_indices],
            ends[np.roll(is_start, -1)] - base_offsets[text_indices],
        )

        span_offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        deduplicated_texts = (
            _remove_byte_ranges(
                data[start:end].data,
                starts[first:last].tolist(),
                ends[first:last].tolist(),
                whole_characters,
            )
            for start, end, first, last in zip(
                offsets, offsets[1:], span_offsets, span_offsets[1:]
            )
        )
        spans = pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays([starts, ends], type=_SPAN)
        )
        return pa.StructArray.from_arrays(
            [spans, pa.array(deduplicated_texts, pa.binary())],
            type=_REMOVAL_RESULT_TYPE,
        )

    # Mark the UDF nondeterministic so filters on its result are not pushed down, which would rerun it in extra workers.
    return remove_spans.asNondeterministic()(encode_utf8("row.text"), "found")


def _remove_byte_ranges(
    text: memoryview, starts: list[int], ends: list[int], whole_characters: bool
) -> bytes:
    def splits_character(position: int) -> bool:
        return (
            whole_characters and position < len(text) and text[position] & 0xC0 == 0x80
        )

    segments = []
    for start, end in zip([0, *ends], [*starts, len(text)]):
        while 0 < start < end and splits_character(start):
            start += 1
        while start < end and splits_character(end):
            end -= 1
        segments.append(text[start:end])
    return b"".join(segments)
