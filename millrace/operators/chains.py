"""Chain traversal by pointer jumping, in O(log n) iterations for a chain of length n."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from millrace.functions.columns import column
from millrace.operators.enrich import check_join_keys
from millrace.operators.skew import hot_keys, lookup_join
from millrace.workspace import materialize


def resolve_chains(edges: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Find the terminal node of each node's chain, and sum the node weights along the path.

    Each iteration points every unfinished node at its target's target (pointer jumping). If an
    iteration finishes no nodes, all remaining nodes lead into cycles.

    Args:
        edges: One row per ``node``, with its ``next`` node and the weight columns. A chain ends at
            a node whose ``next`` is null, or at a node that has no row.

    Returns:
        ``node``, ``end`` and the summed weights. All but ``node`` are null if the chain has a cycle.
    """
    nodes = edges.select(
        "node",
        coalesce("next", "node").alias("target"),
        col("next").isNull().alias("finished"),
        *weight_cols,
    )
    nodes, _, n_unfinished = _checkpoint_iteration(nodes)
    resolved: list[DataFrame] = []
    while n_unfinished:
        all_nodes = reduce(DataFrame.unionByName, resolved, nodes)
        targets = all_nodes.toDF(*(f"ahead_{name}" for name in all_nodes.columns))
        advanced = lookup_join(
            nodes.filter("NOT finished"), targets, {"target": "ahead_node"}
        ).select(
            "node",
            coalesce("ahead_target", "target").alias("target"),
            coalesce("ahead_finished", lit(True)).alias("finished"),
            *((col(w) + coalesce(f"ahead_{w}", lit(0))).alias(w) for w in weight_cols),
        )
        resolved.append(nodes.filter("finished"))
        nodes, n_finished, n_unfinished = _checkpoint_iteration(advanced)
        if not n_finished:
            break
    return reduce(DataFrame.unionByName, resolved, nodes).select(
        "node",
        when(col("finished"), col("target")).alias("end"),
        *(when(col("finished"), col(w)).alias(w) for w in weight_cols),
    )


def find_reachable_nodes(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the ``chosen`` nodes and all nodes reachable from them. Their chains must be acyclic.

    Uses pointer jumping like ``resolve_chains``, doubling the traversed length in each iteration.
    Unreached nodes with no incoming edge are pruned, so the table shrinks as the other chains merge
    or end.

    Args:
        edges: One row per ``node``, with its nullable ``next`` node and a ``chosen`` flag.
        within: Non-null columns that partition the nodes into separate graphs. Also returned.
    """

    def build_join_keys(node_col: str) -> dict[str, str]:
        return {node_col: "_node", **{name: f"_{name}" for name in within}}

    def prefix_columns(df: DataFrame) -> DataFrame:
        return df.toDF(*(f"_{name}" for name in df.columns))

    while True:
        is_finished = expr("next IS NULL OR NOT chosen")
        edges, _, n_unfinished = _checkpoint_iteration(
            edges.withColumn("finished", is_finished)
        )
        if not n_unfinished:
            return edges.filter("chosen").select(*within, "node")
        targets = (
            edges.filter("next IS NOT NULL")
            .groupBy(col("next").alias("node"), *within)
            .agg(F.max("chosen").alias("chosen"))
        )
        active = (
            lookup_join(
                edges, prefix_columns(targets), build_join_keys("node"), left_hot=()
            )
            .filter("chosen OR _node IS NOT NULL")
            .select(
                *within,
                "node",
                "next",
                expr("chosen OR _chosen IS TRUE").alias("chosen"),
            )
        )
        skewed_keys = hot_keys(edges, list(build_join_keys("next")))
        advanced = lookup_join(
            active, prefix_columns(edges), build_join_keys("next"), left_hot=skewed_keys
        )
        edges = advanced.select(*within, "node", col("_next").alias("next"), "chosen")


def _checkpoint_iteration(nodes: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize one iteration, counting its finished and unfinished nodes in the same pass."""
    observation = Observation()
    metrics = count_if("finished").alias("done"), count("*").alias("all")
    materialized = materialize(nodes.observe(observation, *metrics), "links")
    counts = observation.get
    return materialized, counts["done"], counts["all"] - counts["done"]


def enrich_with_root(
    records: DataFrame,
    dimension: DataFrame,
    key: str = "id",
    parent_col: str = "parent_id",
) -> DataFrame:
    """Add the root ancestor of each record's entity, for a hierarchy of any depth.

    A key with several parents uses the smallest. Adds ``outcome`` ('resolved', 'cycle' or
    'unmatched') and, for resolved records, ``root_id`` and the number of ``hops`` to it.
    """
    check_join_keys(records, dimension, {key: key})
    edges = (
        dimension.filter(column(key).isNotNull())
        .groupBy(column(key).alias("node"))
        .agg(F.min(column(parent_col)).alias("next"))
        .withColumn("hops", col("next").isNotNull().cast("bigint"))
    )
    roots = resolve_chains(edges, ["hops"]).toDF("_node", "root_id", "hops")
    outcome = (
        when(col("_node").isNull(), "unmatched")
        .when(col("root_id").isNull(), "cycle")
        .otherwise("resolved")
    )
    return (
        lookup_join(records, roots, {key: "_node"})
        .withColumn("outcome", outcome)
        .drop("_node")
    )
