"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from landtally.llm.tables import join_lookup, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with the smallest node of its component as ``root``.

    ``edges`` has the columns ``node`` and ``neighbour``, with ``neighbour < node``. The steps never
    increase the edge count and repeat until every component is a star. The number of iterations is
    roughly logarithmic in the component size.
    """
    node = col("node")
    neighbour = col("neighbour")
    edges = materialize(edges, "links")
    while True:
        reversed_edges = edges.select(neighbour.alias("node"), node.alias("neighbour"))
        min_neighbours = _find_min_neighbours(edges.unionByName(reversed_edges))
        if min_neighbours.where((col("root") < node) & (col("degree") > 1)).isEmpty():
            return min_neighbours.select("node", "root")
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        edges = materialize(
            _relink_to_root(reversed_edges, min_neighbours).distinct(), "links"
        )
        # Small-star: connect each node and its smaller neighbours to their minimum.
        min_neighbours = _find_min_neighbours(edges)
        root_edges = min_neighbours.select("node", col("root").alias("neighbour"))
        edges = materialize(
            _relink_to_root(edges, min_neighbours).unionByName(root_edges).distinct(),
            "links",
        )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("root"), count("*").alias("degree")
    )
    return materialize(min_neighbours, "minima")


def _relink_to_root(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    return (
        join_lookup(edges, min_neighbours, ["node"], "degree")
        .where(col("neighbour") != col("root"))
        .select(col("neighbour").alias("node"), col("root").alias("neighbour"))
    )
