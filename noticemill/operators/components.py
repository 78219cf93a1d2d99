"""Connected components by iterative graph contraction.

Implements the algorithm from Boegeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). Each node is labelled with the lowest-ranked node in its neighbourhood, and nodes with
the same label are merged. Ranks are hashes, so even a long chain shrinks by a constant fraction
per iteration, and a star of any size is fully contracted after two.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, expr

from noticemill.sinks.workspace import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` connected to another by the edges (``a``, ``b``).

    The label is an arbitrary node of the component. Iterates until no edges remain. Each iteration is saved
    to shared storage to truncate lineage, survive executor loss and give Spark accurate size statistics.
    """
    workspace = Workspace(edges.sparkSession)
    mappings: list[DataFrame] = []
    while True:
        observation = Observation()
        distinct_edges = (
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges = workspace.save(
            f"edges_{len(mappings)}",
            distinct_edges.observe(observation, expr("count(*) AS edges")),
        )
        if observation.get.get("edges", 0) == 0:
            break
        mapping = workspace.save(f"names_{len(mappings)}", _find_min_neighbours(edges))
        mappings.append(mapping)
        edges = _remap_column(_remap_column(edges, "a", mapping), "b", mapping)

    if not mappings:
        return edges.selectExpr("a AS node", "a AS component")
    # Compose the mappings in reverse order so that the large first mapping is joined only once.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _remap_column(mapping, "component", components)
    return components


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    min_endpoint_expr = "if(xxhash64(a) < xxhash64(b), a, b) AS lower_end"
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", min_endpoint_expr)
    return endpoints.groupBy("node").agg(
        expr("min_by(lower_end, xxhash64(lower_end)) AS component")
    )


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Apply a label mapping to one column. Both sides are shuffled, so AQE can split skewed partitions."""
    lookup = mapping.selectExpr(f"node AS {column}", "component AS new_name")
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("new_name", column))
        .select(*df.columns)
    )
