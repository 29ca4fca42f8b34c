"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from hailstat.operators.skew import lookup_join
from hailstat.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given edges from `node` to a smaller `root`.

    The minimum node itself gets no row. The number of iterations is logarithmic in component size,
    and no step collects all of a node's neighbours in one task.
    """
    edges = checkpointed(edges.select("node", "root").filter("root < node").distinct())
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(checkpointed(_large_star(edges))))
    return edges


def add_root_self_loops(components: DataFrame) -> DataFrame:
    """Add a self-loop for each root to the output of `connected_components`."""
    return components.union(components.select("root", "root").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.sum("is_leaf").alias("as_leaf"), count("*").alias("in_all")
    )
    return degrees.filter("as_leaf > 0 AND in_all > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node to the minimum neighbour of each of its roots."""
    min_roots = _min_roots(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_roots, ["root"], spread_by="node", how="left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node, and all its other roots, to its minimum root."""
    joined = lookup_join(edges, _min_roots(edges), ["node"], spread_by="root")
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))
