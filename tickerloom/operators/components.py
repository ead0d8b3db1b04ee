"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.skew import join_skewed
from tickerloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns. Alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), so a path of any length converges
    in roughly a logarithmic number of iterations and the edge count never grows.
    """
    endpoints = edges.columns
    links = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    links = materialize(links.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    return links


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = join_skewed(edges, min_roots, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    neighbours = join_skewed(edges, min_roots, ["node"]).filter(
        F.col("root") != F.col("least")
    )
    return (
        neighbours.select("root", "least")
        .union(min_roots)
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node points to one root and no root has outgoing edges."""
    endpoints = edges.unpivot([], ["node", "root"], "side", "name")
    degrees = endpoints.groupBy("name").agg(
        F.count_if(F.col("side") == "node").alias("outgoing"),
        F.count("*").alias("degree"),
    )
    return degrees.filter((F.col("outgoing") > 0) & (F.col("degree") > 1)).isEmpty()
