"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows logarithmically with component size, regardless of diameter.
High-degree nodes are only aggregated or looked up through a join that salts hot keys, and each
iteration is materialized to the shared directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from millrace.operators.skew import lookup_join
from millrace.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node to the minimum node of its component. The minimum node itself has no row.

    Args:
        edges: Edges from ``node`` to a smaller ``least``, both non-null. The result has the same
            columns.
    """
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, least, false) AS (node, is_larger)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("n"), F.max("is_larger").alias("hangs")
    )
    return not degrees.filter("hangs AND n > 1").count()


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``, the minimum of the endpoint's smaller neighbours, or null if it has none."""
    min_neighbours = edges.groupBy(col("node").alias("of")).agg(
        F.min("least").alias("lowest")
    )
    return lookup_join(edges, min_neighbours, {endpoint_col: "of"})


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "least").select(
        "node", coalesce("lowest", "least").alias("least")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    src = when(col("least") == col("lowest"), col("node")).otherwise(col("least"))
    return (
        _with_min_neighbour(edges, "node")
        .select(src, "lowest")
        .toDF("node", "least")
        .distinct()
    )
