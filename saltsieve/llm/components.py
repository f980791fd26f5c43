"""Connected components of a graph stored as an edge table."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from saltsieve.sources.tables import create_empty_df
from saltsieve.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` with an edge (``a``, ``b``) to another node to its ``component``'s min id.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours. Ranking
    alternates between node id, which collapses a star in one step, and a reseeded hash, which
    shrinks any graph by a constant factor (Boegeholz, Brand and Todor, 2020). Each iteration is
    materialized, and high-degree nodes appear only in aggregations and joins that Spark can split.
    """
    mappings = []
    for iteration in count():
        edges = materialize(
            edges.filter(col("a") != col("b")).select("a", "b").distinct()
        )
        if edges.isEmpty():
            break
        endpoints = array("a", "b")
        incident_edges = edges.select(
            explode(endpoints).alias("node"), endpoints.alias("ends")
        )
        priority = xxhash64("end", lit(iteration)) if iteration % 2 else col("end")
        node_to_root = materialize(
            incident_edges.select("node", explode("ends").alias("end"))
            .groupBy("node")
            .agg(min_by("end", priority).alias("root"))
        )
        mappings.append(node_to_root)
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", node_to_root), "b", node_to_root
        )

    if not mappings:
        return create_empty_df(edges.sparkSession, "node bigint, component bigint")
    # Compose the mappings in reverse order so that only the final join covers all nodes.
    roots = mappings.pop()
    while mappings:
        roots = materialize(_relabel_nodes(mappings.pop(), "root", roots))
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(materialize(component_ids), "root").select("node", "component")


def _relabel_nodes(df: DataFrame, column: str, node_to_root: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmapped nodes unchanged."""
    lookup = node_to_root.select(col("node").alias(column), col("root").alias("_new"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")
