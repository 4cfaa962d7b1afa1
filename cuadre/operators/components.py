"""Connected components by alternating large-star and small-star passes.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It
needs only a logarithmic number of passes in practice, even on long chains, and never increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.operators.joins import lookup_join
from cuadre.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``(node, parent)`` edges to star graphs in which ``parent`` is the component's minimum node.

    Root nodes and isolated nodes have no row of their own in the result.
    """
    oriented_edges = edges.filter(F.col("node") != F.col("parent")).select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    edges = materialize(oriented_edges.distinct(), "edges")
    while not _are_stars(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, ["parent"], "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    with_min_parent = lookup_join(edges, _min_parents(edges), ["node"])
    return with_min_parent.select(
        child.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("degree") > 1)).isEmpty()
