"""Tests for SimHash fingerprints, Hamming distance search and near-duplicate grouping."""

import random
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
import xxhash

from millrace.llm import plans
from millrace.llm.components import connected_components
from millrace.llm.simhash import (
    SHARD_SKEW_FACTOR,
    drop_near_duplicates,
    assign_shards,
    mark_near_duplicates,
)
from millrace.llm.vantage_tree import find_close_pairs
from millrace.session import scoped_settings
from tests.llm.texts import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, lower_ascii, prose, split
from tests.support import collect_tuples


def reference_fingerprint(text: str | None) -> int:
    words = split(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    roots = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return roots


def reference_groups(fingerprints: list[int], max_distance: int) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    close_pairs = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_connected_components(len(fingerprints), close_pairs)


@pytest.mark.parametrize("reach", [0, 1, 2, 4])
def test_vp_tree_matches_brute_force_with_dense_cluster(reach):
    rng = np.random.default_rng(reach)
    uniform = rng.integers(1 << 64, size=1000, dtype=np.uint64)
    bit_flips = np.uint64(1) << rng.integers(64, size=(2, 1000), dtype=np.uint64)
    cluster = uniform[0] ^ rng.integers(1 << 11, size=1500, dtype=np.uint64) << 53
    points = np.unique(
        [
            *uniform,
            *uniform ^ bit_flips[0],
            *uniform ^ bit_flips[0] ^ bit_flips[1],
            *cluster,
        ]
    )
    left, right = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= reach, 1)
    )
    actual = {
        frozenset(pair)
        for batch in find_close_pairs(points, reach)
        for pair in zip(*batch)
    }
    assert actual == set(map(frozenset, zip(points[left], points[right])))


@pytest.mark.parametrize("reach", [1, 2])
def test_sharding_dense_cluster_limits_skew_and_colocates_close_pairs(frame, reach):
    rng = np.random.default_rng(reach)
    uniform = rng.integers(1 << 64, size=1000, dtype=np.uint64)
    bit_flips = np.uint64(1) << rng.integers(64, size=(3, 2000), dtype=np.uint64)
    points = np.unique([*uniform, *uniform[0] ^ np.bitwise_xor.reduce(bit_flips)])
    nodes = points.view(np.int64).tolist()
    assignments = collect_tuples(
        assign_shards(frame("node long", *zip(nodes)), reach, 100), "node", "shard"
    )
    assert (
        max(Counter(shard for _, shard in assignments).values())
        < 2 * SHARD_SKEW_FACTOR * 100
    )
    shards_by_node = defaultdict(set)
    for node, shard in assignments:
        shards_by_node[node].add(shard)
    pairs = np.argwhere(np.bitwise_count(points[:, None] ^ points) <= reach).tolist()
    assert all(shards_by_node[nodes[a]] & shards_by_node[nodes[b]] for a, b in pairs)


@pytest.mark.parametrize("shard_points", [1000, 10])
def test_replication_factor_is_independent_of_shard_count(spark, shard_points):
    points_df = spark.range(5000).selectExpr("xxhash64(id) AS node")
    assert assign_shards(points_df, 2, shard_points).count() == 3 * 5000


@pytest.mark.usefixtures("as_if_large")
def test_finds_connected_components_of_chain_and_star_graphs(frame):
    chain = random.Random(0).sample(range(30), 30)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(40, 99))]
    components_df = connected_components(
        frame("least long, node long", *map(sorted, edges))
    )
    expected = [
        (node, root)
        for node, root in enumerate(reference_connected_components(100, edges))
        if node != root
    ]
    assert collect_tuples(components_df, "node", "least") == expected


@pytest.mark.parametrize("shard_points", [None, 20, 1])
def test_groups_match_brute_force_for_any_shard_count(numbered, shard_points):
    texts = [*EDGE_CASE_TEXTS, prose(0).upper(), prose(0)]
    for seed in range(1, 9):
        words = split(prose(seed, 400))
        texts += [" ".join(words[2 * offset :]) for offset in range(12)]
    fingerprints = [reference_fingerprint(text) for text in texts]
    marked_df = mark_near_duplicates(numbered(*texts), shard_points=shard_points)
    _, signed_fingerprints, groups = zip(
        *collect_tuples(marked_df, "doc_id", "fingerprint", "component_id")
    )
    assert [bits % (1 << 64) for bits in signed_fingerprints] == fingerprints
    assert list(groups) == reference_groups(fingerprints, 2)
    assert any(
        (fingerprints[i] ^ fingerprints[group]).bit_count() > 2
        for i, group in enumerate(groups)
    )


def test_keeps_exactly_one_row_per_group(frame):
    text_a, text_b = prose(1), prose(2)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (6, text_a.upper()),
        (5, text_b),
        *[(None, None)] * 2,
    ]
    deduped_rows = collect_tuples(drop_near_duplicates(frame(DOCUMENT_SCHEMA, *rows)))
    assert deduped_rows == [(None, None), *sorted([(5, text_a), (5, text_b)])]


@pytest.mark.usefixtures("as_if_large")
def test_drop_near_duplicates_shuffles_texts_once(spark, numbered):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = (
            drop_near_duplicates(numbered(prose(1), prose(2)))
            ._jdf.queryExecution()
            .executedPlan()
        )
    text_branch_nodes = []
    while plan.children().nonEmpty():
        text_branch_nodes.append((plan := plan.children().head()).nodeName())
    assert text_branch_nodes.count("Exchange") == 1


def test_report_matches_reference(spark, small_dir):
    doc_ids, texts = zip(
        *collect_tuples(plans.documents(spark, small_dir), "doc_id", "text")
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    groups = [doc_ids[root] for root in reference_groups(fingerprints, 2)]
    expected = list(zip(doc_ids, (f"{bits:016x}" for bits in fingerprints), groups))
    assert collect_tuples(plans.near_duplicates(spark, small_dir)) == expected
