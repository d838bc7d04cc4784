"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.llm.corpus import stage_with_shuffle_cleanup
from acervo.operators.relational import skew_safe_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, root` for each non-root node in the two-column edge list `edges`.

    The root is the smallest node in its component. Neighbours are aggregated to their minimum and
    never collected, so a node may have any degree. The number of iterations grows with the
    logarithm of the longest path.
    """
    src, dst = edges.columns
    edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    current = stage_with_shuffle_cleanup(
        edges.where("node <> root").distinct(), "edges"
    )
    while current.count and not _is_star_forest(current.rows):
        previous = current
        current = stage_with_shuffle_cleanup(
            _small_star_step(_large_star_step(current.rows)), "edges"
        )
        previous.release()
    return current.rows


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("centre", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _symmetrise_edges(edges).groupBy("centre")
    nodes = nodes.agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    return nodes.where("least < centre and degree > 1").count() == 0


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("root").alias("least")).toDF("root", "least")
    )
    return skew_safe_join(edges, min_neighbours, "root").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    stars = skew_safe_join(edges, min_neighbours, "node", "inner").select(
        child, "least"
    )
    return stars.toDF("node", "root").distinct()
