"""Tests for graph reachability from start nodes and the scan cost of applying a change log."""

import random

from millrace.operators.chains import find_reachable_nodes
from millrace.operators.versions import apply_changes
from millrace.plans.dataset import table
from tests.support import physical_plan, collect_tuples

EDGE_SCHEMA = "graph int, node long, next long, chosen boolean"


def test_reachable_nodes_match_sequential_traversal(frame, as_if_large):
    rng, edges, visited = random.Random(0), [], []
    for graph, start in enumerate((0, 17, 39)):
        successors = {node: min(node + rng.randint(1, 6), 39) for node in range(39)}
        edges += [
            (graph, node, successors.get(node), node == start) for node in range(40)
        ]
        node = start
        while node is not None:
            visited.append((graph, node))
            node = successors.get(node)
    assert (
        collect_tuples(
            find_reachable_nodes(frame(EDGE_SCHEMA, *edges), within=["graph"])
        )
        == visited
    )


def test_no_nodes_are_reachable_without_start_nodes(frame):
    assert find_reachable_nodes(
        frame(EDGE_SCHEMA, (0, 1, 2, False), (0, 2, 1, False))
    ).isEmpty()


def test_apply_changes_scans_change_log_once(spark, small_dir):
    snapshot_df, changes_df = (
        table(spark, small_dir, name) for name in ("entities", "entity_changes")
    )
    current_df = apply_changes(snapshot_df, changes_df)
    current_df.collect()
    final_plan = physical_plan(current_df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 2
