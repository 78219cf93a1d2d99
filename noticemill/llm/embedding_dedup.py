"""Find near-duplicate embeddings with random projection LSH and sorted neighbourhood search.

Each pass hashes every vector with 64 random hyperplanes and sorts by the concatenated bits, which places
vectors with high cosine similarity close together. Every vector is compared with a bounded window of its
predecessors, and the verified pairs (links) from all passes are merged into connected components.

The number of passes is chosen so that a linked pair is likely to share a hash prefix in at least one. When vectors
are clustered, a *run* (the bucket of vectors sharing a prefix) can be longer than the window. These dense runs are
compared exhaustively in tiles, so the probability of finding a pair does not depend on the local density.

A window cannot cover all links of a large group, so links are then counted exactly within each
component. Vectors in its *core*, those within half the threshold angle of its centroid, are all linked to each
other and need no comparison. Only non-core vectors are compared with the whole component, tile by tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    posexplode,
    xxhash64,
)

from noticemill.llm.arrays import find_run_starts, union_components, rebatch_by_key
from noticemill.llm.corpus import read_table
from noticemill.llm.distribution import (
    with_global_position,
    broadcast_if_small,
    materialize,
    assign_join_tiles,
)
from noticemill.operators.components import connected_components
from noticemill.operators.skew import HotKeys
from noticemill.session import get_shuffle_partitions

MIN_COSINE = 0.93
WINDOW = 128
RECALL = 0.999
HASH_BITS = 64
TILE_ROWS = 1024
# Size, in windows, of each block of sorted rows sent to a task. A block also includes the preceding window.
WINDOWS_PER_BLOCK = 4
# Number of passes shuffled together. Limits disk usage to a few times the input size.
PASSES_PER_BATCH = 4
# Tile size multiplier for dense runs. Larger tiles reduce vector replication.
DENSE_RUN_TILE_FACTOR = 8
# Number of rows of a dense-run tile compared at a time. Limits memory usage per task.
ROWS_PER_BATCH = 128

Batches = Iterator[pa.RecordBatch]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    window: int = WINDOW,
    recall: float = RECALL,
    seed: int = 0,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Link ``vectors`` (``vec_id``, ``embedding``, ``label``) with the same label and similarity >= ``min_cosine``.

    Returns, per row: ``vec_id``, ``n_links`` (number of linked vectors), ``component_id`` (lowest id in its
    connected component) and ``kept`` (whether it has that id). Cosine similarity is computed in double precision,
    and no pair below the threshold is linked. The number of passes is chosen to find an isolated pair at the threshold
    with probability ``recall``, however clustered its label is. Link counts within a component are exact.

    A row has no links if its id or label is null, or its vector is null, empty, zero, or contains a
    null or non-finite value. Vectors of different dimensions are never linked. Rows with the same id are
    deduplicated to the greatest vector and share its result. Other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "min_cosine must be in (0, 1], recall in (0, 1) and the window positive"
        )
    valid_vectors = materialize(_filter_valid_vectors(vectors))
    (max_group_size,) = (
        valid_vectors.groupBy("space").count().agg(F.max("count")).first()
    )
    passes = range(compute_num_passes(max_group_size or 1, min_cosine, window, recall))

    pass_batches = (
        passes[start : start + PASSES_PER_BATCH] for start in passes[::PASSES_PER_BATCH]
    )
    orderings = [
        _sort_by_projection_hash(valid_vectors, pass_batch, seed)
        for pass_batch in pass_batches
    ]
    window_links = [
        materialize(_find_window_links(valid_vectors, ordering, min_cosine, window))
        for ordering in orderings
    ]
    components = connected_components(reduce(DataFrame.union, window_links))
    if prefix_bits := compute_prefix_bits(max_group_size or 1, window):
        components = materialize(components)
        dense_runs = _find_dense_runs(
            valid_vectors,
            reduce(DataFrame.union, orderings),
            components,
            prefix_bits,
            window,
        )
        components = _merge_components(
            components,
            _find_dense_run_links(valid_vectors, dense_runs, min_cosine, tile_rows),
        )
    members = materialize(_get_component_members(valid_vectors, components, min_cosine))
    results = members.select("vec_id", "component_id").join(
        _count_links(members, min_cosine, tile_rows), "vec_id"
    )

    return (
        vectors.select("vec_id")
        .join(results, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
            "coalesce(component_id = vec_id, true) AS kept",
        )
    )


def compute_prefix_bits(group_size: int, window: int) -> int:
    """Return the hash prefix length that splits uniformly distributed vectors into runs of at most half a window."""
    return math.ceil(math.log2(2 * group_size / window)) if group_size > window else 0


def compute_num_passes(
    group_size: int, min_cosine: float, window: int, recall: float
) -> int:
    """Return the number of passes needed to reach ``recall``.

    A pass finds a pair, in a window or a dense run, if it shares a hash prefix (see :func:`compute_prefix_bits`).
    """
    if group_size <= window:
        return 1
    collision_prob = (1 - math.acos(min_cosine) / math.pi) ** compute_prefix_bits(
        group_size, window
    )
    return math.ceil(math.log(1 - recall) / math.log1p(-min(collision_prob, 0.9)))


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's component and its count of same-label links with cosine similarity >= 0.93."""
    return find_near_duplicate_vectors(read_table(spark, source, "embeddings"))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid vectors, deduplicated by id. Only vectors in the same ``space`` are comparable."""
    valid_vectors = vectors.filter(
        """vec_id IS NOT NULL AND label IS NOT NULL
           AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"""
    )
    point_expr = (
        "struct(concat(size(embedding), ':', string(label)) AS space, embedding)"
    )
    deduplicated = valid_vectors.groupBy(
        col("vec_id").cast("long").alias("vec_id")
    ).agg(expr(f"max({point_expr}) AS point"))
    return deduplicated.select("vec_id", "point.*")


def _normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings of equal dimension to a matrix of L2-normalized rows, avoiding overflow."""
    values = pa.chunked_array(embeddings).combine_chunks().flatten().to_numpy()
    matrix = values.astype(np.float64).reshape(len(embeddings), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _projection_hashes(passes: range, seed: int) -> Column:
    @arrow_udf("array<long>")
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        hashes = np.empty((len(embeddings), len(passes)), np.int64)
        for dim in np.unique(dims):
            indices = np.flatnonzero(dims == dim)
            hyperplanes = np.random.default_rng([seed, passes.start]).standard_normal(
                (dim, len(passes) * HASH_BITS)
            )
            hashes[indices] = np.packbits(
                _normalize_embeddings(embeddings.take(indices)) @ hyperplanes > 0,
                axis=1,
            ).view(">i8")
        return pa.ListArray.from_arrays(
            np.arange(0, hashes.size + 1, len(passes)), hashes.ravel()
        )

    return hash_embeddings("embedding")


def _sort_by_projection_hash(vectors: DataFrame, passes: range, seed: int) -> DataFrame:
    """Return each vector's ``hash`` and ``position`` for the given passes. Embeddings are dropped before the sort."""
    hashed = vectors.select(
        "vec_id",
        "space",
        posexplode(_projection_hashes(passes, seed)).alias("pass", "hash"),
    )
    with_pass_ids = hashed.withColumn("pass", col("pass") + passes.start)
    with_tie_break = with_pass_ids.withColumn("tie_break", xxhash64("vec_id", "pass"))
    return with_global_position(
        with_tie_break, ["pass", "space", "hash", "tie_break", "vec_id"]
    )


def _find_window_links(
    vectors: DataFrame, ordering: DataFrame, min_cosine: float, window: int
) -> DataFrame:
    """Find links in a sliding window over ``ordering``. Vectors are joined to their positions and shuffled once."""
    block_rows = WINDOWS_PER_BLOCK * window
    block_expr = f"explode(sequence(position div {block_rows}, (position + {window}) div {block_rows})) AS block"
    with_blocks = (
        ordering.select("vec_id", "position")
        .join(vectors, "vec_id")
        .selectExpr("*", block_expr)
    )
    partitioned = with_blocks.repartition(
        get_shuffle_partitions(vectors.sparkSession), "block"
    )
    compare_windows = partial(_compare_windows, min_cosine=min_cosine, window=window)
    return partitioned.sortWithinPartitions("block", "space", "position").mapInArrow(
        compare_windows, "a long, b long"
    )


def _iter_groups(batches: Batches, key_cols: list[str]) -> Iterator[pa.Table]:
    for table in rebatch_by_key(batches, key_cols):
        starts = find_run_starts(*(table[key].to_numpy() for key in key_cols))
        yield from (
            table[start:end] for start, end in zip(starts, [*starts[1:], len(table)])
        )


def _compare_windows(batches: Batches, min_cosine: float, window: int) -> Batches:
    """Yield a spanning forest of each block's verified pairs, which preserves their connectivity."""
    for block in _iter_groups(batches, ["block", "space"]):
        ids = block["vec_id"].to_numpy()
        unit_vectors = _normalize_embeddings(block["embedding"])
        src, dst = np.nonzero(
            np.triu(np.tril(unit_vectors @ unit_vectors.T >= min_cosine, -1), -window)
        )
        roots = ids[union_components(np.arange(len(ids)), src, dst)]
        yield pa.record_batch({"a": roots[roots != ids], "b": ids[roots != ids]})


def _find_dense_runs(
    vectors: DataFrame,
    ordering: DataFrame,
    components: DataFrame,
    prefix_bits: int,
    window: int,
) -> DataFrame:
    """Return the members of each ``run`` in which the sliding window may have missed a link between components.

    Every member is a candidate (``asks`` is false). Only members outside the run's largest component are also
    queries (``asks`` is true), which avoids comparing a large cluster of duplicates with itself. If a space's runs
    contain more pairs than the space itself, it is treated as a single run and searched exhaustively.
    """
    prefix_expr = f"shiftrightunsigned(hash, {HASH_BITS - prefix_bits})"
    by_prefix = ordering.selectExpr(
        "vec_id",
        "space",
        "false AS whole",
        f"xxhash64(space, pass, {prefix_expr}) AS run",
    )
    by_space = vectors.selectExpr(
        "vec_id", "space", "true AS whole", "xxhash64(space) AS run"
    )
    joined = by_prefix.union(by_space).join(
        components.withColumnRenamed("node", "vec_id"), "vec_id", "left"
    )
    run_members = joined.withColumn("component", coalesce("component", "vec_id"))

    key_cols = ["space", "whole", "run"]
    component_counts = run_members.groupBy(*key_cols, "component").agg(
        count("*").alias("share")
    )
    run_stats = component_counts.groupBy(*key_cols).agg(
        F.sum("share").alias("size"), expr("max(struct(share, component)) AS largest")
    )
    dense_runs = run_stats.filter(f"size > {window + 1} AND size > largest.share")
    run_costs = materialize(
        dense_runs.withColumn("pairs", expr("double(size) * (size - largest.share)"))
    )
    strategy_by_space = run_costs.groupBy("space").agg(
        expr("sum(if(whole, pairs, -pairs)) <= 0 AS whole")
    )
    selected_runs = broadcast_if_small(
        run_costs.join(strategy_by_space, ["space", "whole"]).select(
            *key_cols, "largest"
        )
    )
    is_query_expr = "explode(if(component <> largest.component, array(true, false), array(false))) AS asks"
    return materialize(
        run_members.join(selected_runs, key_cols).selectExpr(
            "vec_id", "component", "run", is_query_expr
        )
    )


def _find_dense_run_links(
    vectors: DataFrame, dense_runs: DataFrame, min_cosine: float, tile_rows: int
) -> Iterator[DataFrame]:
    """Yield cross-component links in dense runs, in chunks that each use about as much disk as a batch of passes."""
    if dense_runs.isEmpty():
        return
    tiles = assign_join_tiles(
        dense_runs, "run", "asks", "vec_id", DENSE_RUN_TILE_FACTOR * tile_rows
    )
    num_partitions = get_shuffle_partitions(vectors.sparkSession)
    # Keep chunks large enough to give each task one default-sized tile.
    chunk_rows = max(
        PASSES_PER_BATCH * vectors.count(),
        2 * DENSE_RUN_TILE_FACTOR * TILE_ROWS * num_partitions,
    )
    num_chunks = math.ceil(tiles.count() / chunk_rows)
    find_links = partial(_link_in_tiles, min_cosine=min_cosine)
    for chunk_id in range(num_chunks):
        chunk = tiles.filter(
            f"pmod(xxhash64(run, tile), {num_chunks}) = {chunk_id}"
        ).join(vectors, "vec_id")
        partitioned = chunk.repartition(
            num_partitions, "run", "tile"
        ).sortWithinPartitions("run", "tile", "space")
        yield materialize(partitioned.mapInArrow(find_links, "a long, b long"))


def _link_in_tiles(batches: Batches, min_cosine: float) -> Batches:
    """Yield a spanning forest of the components connected by each tile's verified pairs."""
    for tile in _iter_groups(batches, ["run", "tile", "space"]):
        unit_vectors = _normalize_embeddings(tile["embedding"])
        is_query = tile["asks"].to_numpy()
        component_ids, components = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        query_indices = np.flatnonzero(is_query)
        candidates = unit_vectors[~is_query].T
        candidate_components = components[~is_query]
        root_indices = np.arange(len(component_ids))
        for start in range(0, len(query_indices), ROWS_PER_BATCH):
            batch_indices = query_indices[start : start + ROWS_PER_BATCH]
            src, dst = np.nonzero(
                unit_vectors[batch_indices] @ candidates >= min_cosine
            )
            root_indices = union_components(
                root_indices, components[batch_indices[src]], candidate_components[dst]
            )
        roots = component_ids[root_indices]
        yield pa.record_batch(
            {
                "a": roots[roots != component_ids],
                "b": component_ids[roots != component_ids],
            }
        )


def _merge_components(
    components: DataFrame, link_chunks: Iterator[DataFrame]
) -> DataFrame:
    """Return the connected components after adding the new links."""
    new_links = [links for links in link_chunks if not links.isEmpty()]
    existing_links = components.selectExpr("node AS a", "component AS b")
    return (
        connected_components(reduce(DataFrame.union, new_links, existing_links))
        if new_links
        else components
    )


def _get_component_members(
    vectors: DataFrame, components: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the linked vectors with their ``component_id`` and ``outside_core`` flag."""

    def build_norm_expr(col_name: str) -> str:
        return f"aggregate({col_name}, 0D, (norm, x) -> hypot(norm, x))"

    joined = vectors.join(components.withColumnRenamed("node", "vec_id"), "vec_id")
    members = materialize(joined.withColumn("norm", expr(build_norm_expr("embedding"))))
    by_axis = members.select(
        "component", "vec_id", "norm", posexplode("embedding").alias("axis", "x")
    )
    axis_means = by_axis.groupBy("component", "axis").agg(
        expr("avg(x / norm) AS x"), F.min("vec_id").alias("lowest")
    )
    centroids = axis_means.groupBy("component").agg(
        F.min("lowest").alias("component_id"),
        expr("sort_array(collect_list(struct(axis, x))).x AS centre"),
    )
    # The epsilon guards against rounding errors by sending borderline vectors to the exact comparison.
    core_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9
    dot_product_expr = "aggregate(zip_with(embedding, centre, (x, c) -> x / norm * c), 0D, (total, x) -> total + x)"
    return (
        HotKeys(members, ["component"])
        .left_join(members, "vec_id", centroids)
        .selectExpr(
            "vec_id",
            "component_id",
            "embedding",
            f"{dot_product_expr} <= {core_cosine}D * {build_norm_expr('centre')} AS outside_core",
        )
    )


def _count_links(members: DataFrame, min_cosine: float, tile_rows: int) -> DataFrame:
    component_stats = members.groupBy("component_id").agg(
        expr("count_if(NOT outside_core) AS core_size"),
        expr("bool_or(outside_core) AS needs_comparing"),
    )
    with_stats = HotKeys(members, ["component_id"]).left_join(
        members, "vec_id", component_stats
    )
    core_counts = with_stats.filter("NOT outside_core").selectExpr(
        "vec_id", "core_size - 1 AS n_links"
    )

    is_query_expr = (
        "explode(if(outside_core, array(true, false), array(false))) AS asks"
    )
    to_compare = materialize(
        with_stats.filter("needs_comparing").selectExpr(*members.columns, is_query_expr)
    )
    tiles = assign_join_tiles(to_compare, "component_id", "asks", "vec_id", tile_rows)
    partitioned = tiles.repartition(
        get_shuffle_partitions(members.sparkSession), "component_id", "tile"
    )
    count_tile_links = partial(_count_links_in_tiles, min_cosine=min_cosine)
    non_core_counts = partitioned.sortWithinPartitions(
        "component_id", "tile"
    ).mapInArrow(count_tile_links, "vec_id long, n_links long")
    return (
        core_counts.union(non_core_counts)
        .groupBy("vec_id")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _count_links_in_tiles(batches: Batches, min_cosine: float) -> Batches:
    """Count all links of non-core vectors on the query side, and core vectors' links to them on the candidate side."""
    for tile in _iter_groups(batches, ["component_id", "tile"]):
        ids = tile["vec_id"].to_numpy()
        unit_vectors = _normalize_embeddings(tile["embedding"])
        is_query = tile["asks"].to_numpy()
        is_linked = (
            unit_vectors[is_query] @ unit_vectors[~is_query].T >= min_cosine
        ) & (ids[is_query, None] != ids[~is_query])
        counts = np.zeros(len(ids), np.int64)
        counts[is_query] = is_linked.sum(axis=1)
        counts[~is_query] = (
            is_linked.sum(axis=0) * ~tile["outside_core"].to_numpy()[~is_query]
        )
        yield pa.record_batch(
            {"vec_id": ids[counts > 0], "n_links": counts[counts > 0]}
        )
