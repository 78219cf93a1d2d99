"""Cluster documents by metadata into shards of equal byte size, using a k-d tree built with DataFrame functions only.

Each tree cell covers a range of shards. It is split along its widest dimension at the byte-weighted
median or, if its shard count is odd, at the quantile proportional to each side's shard count. All cells
at a level are split by one distributed sort of the metadata, excluding the text. Row order is the
final tie-breaker, so a split can divide a skewed source or a group of duplicates.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    crc32,
    element_at,
    lit,
    log1p,
    octet_length,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from noticemill.llm.corpus import left_join_results, read_table, encode_utf8
from noticemill.llm.distribution import (
    MAX_BROADCAST_ROWS,
    with_global_position,
    materialize,
)

# Size of the id, which each row stores in addition to its text.
ROW_OVERHEAD_BYTES = 8
_ROW_COLUMNS = ("doc_id", "size", "text_crc32")


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str | Column],
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Assign ``docs`` (``doc_id``, ``text``) to a fixed number of ``shards``, or to shards of about ``target_bytes``.

    Returns ``doc_id``, ``size``, ``text_crc32``, a zero-based ``shard``, and ``slot``, the row's contiguous
    zero-based index in its shard. Shard sizes deviate from the mean by at most the size of the largest row.

    Each dimension's range is normalised by its range over the whole input. Numeric and temporal values are used
    directly; other values are categorical and ordered by hash. Null and non-finite values sort first. Null
    text is treated as empty. Duplicate rows and rows with a null id each get their own slot.
    Some shards stay empty if the rows are too few or too large to fill them all. Other columns are ignored.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give at least one dimension, and a positive number of either shards or target bytes"
        )
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    points = materialize(
        docs.select(
            "doc_id",
            (octet_length(encode_utf8("text")).cast("long") + ROW_OVERHEAD_BYTES).alias(
                "size"
            ),
            _text_checksum().alias("text_crc32"),
            *(
                _coordinate(docs, dimension).alias(axis)
                for dimension, axis in zip(dimensions, axes)
            ),
        )
    )
    total_bytes, *global_ranges = points.agg(
        coalesce(F.sum("size"), lit(0)), *map(_axis_range, axes)
    ).first()
    shards = shards or max(math.ceil(total_bytes / target_bytes), 1)
    if shards > MAX_BROADCAST_ROWS:
        raise ValueError(
            f"{shards} shards are too many, since every task is sent one row for each"
        )

    cells = points.withColumns({"low": lit(0), "high": lit(shards)})
    for _ in range(max((shards - 1).bit_length(), 1)):
        cells = _split_cells(
            cells.drop("position"), dict(zip(axes, global_ranges)), total_bytes / shards
        )

    # Each shard's rows are contiguous after the last sort. The broadcast side has only one row per shard.
    shard_starts = cells.groupBy("low").agg(F.min("position").alias("first_position"))
    return cells.join(broadcast(shard_starts), "low").selectExpr(
        *_ROW_COLUMNS, "low AS shard", "position - first_position AS slot"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write ``docs`` as Parquet to a new ``output_dir``, partitioned by the ``shard`` from :func:`assign_shards`.

    Several tasks may write one shard; reading its files in name order yields the rows in ``slot`` order.
    Input columns named ``shard`` or ``slot`` are replaced. Rows with the same id and text are treated as duplicates.
    """
    join_keys = {"doc_id": col("doc_id"), "text_crc32": _text_checksum()}
    grouped = docs.drop("shard", "slot").groupBy(
        *(key.alias(name) for name, key in join_keys.items())
    )
    deduplicated = grouped.agg(any_value(struct("*")).alias("content"))
    joined = left_join_results(
        assignment, {name: col(name) for name in join_keys}, deduplicated
    )
    sharded = joined.select("content.*", "row.shard", "row.slot")
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to 24 shards of near-equal byte size, clustered by language, source and length."""
    docs = read_table(spark, source, "documents")
    assignment = assign_shards(docs, ["lang", "source", log1p("n_chars")], shards=24)
    return assignment.selectExpr(
        *_ROW_COLUMNS, "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def _text_checksum() -> Column:
    return crc32(encode_utf8("text"))


def _coordinate(docs: DataFrame, dimension: str | Column) -> Column:
    value = col(dimension) if isinstance(dimension, str) else dimension
    data_type = docs.select(value).schema[0].dataType
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return value.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return when(value.isNotNull(), xxhash64(value).cast("double"))


def _axis_range(axis: str) -> Column:
    return coalesce(F.max(axis) - F.min(axis), lit(0.0))


def _split_cells(
    cells: DataFrame, global_ranges: dict[str, float], shard_bytes: float
) -> DataFrame:
    """Halve the shard range ``low`` to ``high`` of every cell that has more than one shard, and add ``position``."""
    ranges = array(
        *(
            _axis_range(axis) / (global_range or 1.0)
            for axis, global_range in global_ranges.items()
        )
    )
    # Small enough to broadcast: there is at most one cell per shard.
    split_axes = cells.groupBy("low").agg(
        array_position(ranges, array_max(ranges)).cast("int").alias("widest")
    )
    coordinate = element_at(array(*global_ranges), col("widest"))
    projected = cells.join(broadcast(split_axes), "low").withColumn("along", coordinate)
    ordered = with_global_position(
        projected,
        ["low", "along", *global_ranges, "text_crc32", "doc_id", "size"],
        col("size"),
    )

    # Split at global byte offsets that are multiples of the mean shard size, so rounding errors do not accumulate.
    low, high = col("low"), col("high")
    mid = shiftright(low + high + 1, 1)
    is_upper_half = (mid < high) & (
        col("weight_before") + col("size") / 2 >= mid * shard_bytes
    )
    bounds = {
        "low": when(is_upper_half, mid).otherwise(low),
        "high": when(is_upper_half, high).otherwise(mid),
    }
    return ordered.withColumns(bounds).select(*cells.columns, "position")
