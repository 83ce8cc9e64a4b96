"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import prepare_join_side
from riskloom.sources.storage import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges (a, b) to ``root``, its component's smallest node.

    Root nodes are omitted from the result. The number of iterations grows logarithmically with
    component size, and a node's neighbours are only aggregated to their minimum, never collected.
    """
    links_df = edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    links_df = checkpoint(links_df.distinct())
    while not _is_star_forest(links_df):
        links_df = checkpoint(_small_star(_large_star(links_df)))
    return links_df


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    symmetric_df = links_df.selectExpr(
        "stack(2, node, root, root, node) AS (node, other)"
    )
    node_stats_df = symmetric_df.groupBy("node").agg(
        F.min("other").alias("low"), F.count("*").alias("degree")
    )
    return node_stats_df.filter("low < node AND degree > 1").count() == 0


def _large_star(links_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = links_df.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("low")
    )
    joined_df = links_df.join(prepare_join_side(min_neighbour_df), "root", "left")
    return joined_df.selectExpr("node", "coalesce(low, root) AS root")


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = links_df.groupBy("node").agg(F.min("root").alias("low"))
    joined_df = links_df.join(prepare_join_side(min_neighbour_df), "node")
    return joined_df.selectExpr(
        "if(root = low, node, root) AS node", "low AS root"
    ).distinct()
