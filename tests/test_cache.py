"""Tests for dimension caching: refresh, eviction, and the snapshot each batch reads."""

from dataclasses import dataclass

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import udf

from millrace import (
    Adaptive,
    DimensionCache,
    Expiring,
    OnChange,
    Pinned,
    SettingsError,
    StoredDimension,
    memory_budget,
)
from millrace.operators.skew import hot_keys
from millrace.session import StorageMemory
from tests.support import physical_plan, collect_tuples


@dataclass
class SettableValue:
    """Callable stub with a settable return value, such as a fake clock or memory budget."""

    value: float | None = 0

    def __call__(self) -> float | None:
        return self.value


@pytest.fixture
def store(frame, path):
    """Return a function that overwrites the dimension table with one row of the given version."""

    def write_version(version: int) -> None:
        df = frame("id string, version int", ("a", version))
        df.write.mode("overwrite").parquet(path("dimension"))

    return write_version


@pytest.fixture
def new_cache(spark, store, path):
    store(1)
    caches = []

    def make_cache(policy, **settings) -> DimensionCache:
        source = StoredDimension.table(spark, path("dimension"))
        caches.append(DimensionCache(source, policy, **settings))
        return caches[-1]

    yield make_cache
    for cache in caches:
        cache.release()


def get_version_and_hit(cache: DimensionCache) -> tuple[int, bool]:
    """Take a snapshot and return its dimension version and whether it was a cache hit."""
    snapshot = cache.snapshot()
    ((version,),) = collect_tuples(snapshot.rows, "version")
    return version, snapshot.hit


def persisted_rdd_ids(spark) -> set[int]:
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def test_cache_expires_only_when_age_strictly_exceeds_ttl(new_cache, store):
    clock = SettableValue()
    cache = new_cache(Expiring(), clock=clock)
    assert get_version_and_hit(cache) == (1, False)
    store(2)
    clock.value = 3600
    assert get_version_and_hit(cache) == (1, True)
    clock.value = 3600.001
    assert get_version_and_hit(cache) == (2, False)


def test_cache_without_policy_rereads_table_even_when_cached_elsewhere(
    new_cache, store
):
    pinned = new_cache(Pinned())
    uncached = new_cache(None)
    assert get_version_and_hit(pinned) == get_version_and_hit(uncached) == (1, False)
    store(2)
    assert (get_version_and_hit(pinned), get_version_and_hit(uncached)) == (
        (1, True),
        (2, False),
    )


def test_source_file_change_replaces_cached_snapshot(spark, new_cache, store):
    baseline_ids = persisted_rdd_ids(spark)
    cache = new_cache(OnChange())
    assert [get_version_and_hit(cache), get_version_and_hit(cache)] == [
        (1, False),
        (1, True),
    ]
    store(2)
    assert [get_version_and_hit(cache), get_version_and_hit(cache)] == [
        (2, False),
        (2, True),
    ]
    assert len(persisted_rdd_ids(spark) - baseline_ids) == 1


def test_cached_snapshot_survives_block_loss_and_source_overwrite(
    spark, new_cache, store
):
    baseline_ids = persisted_rdd_ids(spark)
    cache = new_cache(Pinned())
    get_version_and_hit(cache)
    store(2)
    for rdd_id in persisted_rdd_ids(spark) - baseline_ids:
        spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
            rdd_id, True
        )
    assert get_version_and_hit(cache) == (1, True)


def test_falls_back_to_uncached_reads_while_over_memory_budget(
    spark, new_cache, store, caplog
):
    baseline_ids = persisted_rdd_ids(spark)
    budget = SettableValue(None)
    cache = new_cache(Pinned(), budget_bytes=budget)
    get_version_and_hit(cache)
    store(2)
    budget.value = 10
    assert [get_version_and_hit(cache), get_version_and_hit(cache)] == [
        (2, False),
        (2, False),
    ]
    assert persisted_rdd_ids(spark) <= baseline_ids
    assert caplog.text.count("Falling back to uncached reads") == 1
    budget.value = memory_budget(spark)()
    assert [get_version_and_hit(cache), get_version_and_hit(cache)] == [
        (2, False),
        (2, True),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("copies", [1, 100])
def test_large_cached_dimension_is_not_shuffled_or_sorted_again(
    spark, path, new_cache, frame, copies
):
    filler_df = spark.range(1000).selectExpr("string(id) AS id", "0 AS version")
    filler_df.write.mode("append").parquet(path("dimension"))
    ids = ["a"] * copies + [f"b{n}" for n in range(200)]
    records_df = frame("n int, id string", *enumerate(ids))
    snapshot = new_cache(Pinned()).snapshot(lambda: hot_keys(records_df, ["id"]))
    joined_df = snapshot.enrich(records_df, {"id": "id"})
    batch_plan, cache_scan, _ = physical_plan(joined_df).partition("InMemoryTableScan")
    assert (
        cache_scan and batch_plan.count("Exchange") == batch_plan.count("Sort [") == 1
    )
    assert "Union" not in batch_plan
    assert collect_tuples(joined_df, "id", "version") == [
        (id, 1 if id == "a" else None) for id in sorted(ids)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("key", "hot"), [("n", 0), ("if(n % 5 = 0, 0, n)", 1)])
def test_large_derived_dimension_is_evaluated_once_per_load(spark, key, hot):
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda n: udf_calls.add(1) or n, "bigint").asNondeterministic()
    numbers_df = (
        spark.range(1000, numPartitions=2)
        .select(counting_udf("id").alias("n"))
        .distinct()
    )
    dim_df = numbers_df.selectExpr(f"{key} AS id", "n")
    cache = DimensionCache(
        StoredDimension(spark, [], lambda: dim_df, immutable_files=True), Pinned()
    )
    snapshot = cache.snapshot()
    assert collect_tuples(snapshot.rows, "n") == list(zip(range(1000)))
    cache.release()
    assert (udf_calls.value, len(snapshot.hot_keys)) == (1000, hot)


@pytest.mark.usefixtures("as_if_large")
def test_large_reload_preserves_edge_cases_and_caches_one_recoverable_copy(
    spark, path, frame
):
    entities = [("a", 1), ("a", 1), ("b", 2), ("b", 3), ("", None), ("c", 4), (None, 5)]
    frame("id string, version int", *entities).write.parquet(path("entities"))
    log_schema = (
        "change_id int, committed_at int, id string, is_delete boolean, version int"
    )
    source = StoredDimension.with_change_log(
        spark, path("entities"), path("log"), frame(log_schema).schema
    )
    records_df = frame("id string", *zip([None, "", "a", "b", "b", "c"]))
    baseline_ids = persisted_rdd_ids(spark)
    cache = DimensionCache(source, OnChange())

    def apply_and_enrich(*changes: tuple) -> list[tuple]:
        frame(log_schema, *changes).write.mode("append").parquet(path("log"))
        snapshot = cache.snapshot()
        (rdd_id,) = persisted_rdd_ids(spark) - baseline_ids
        spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
            rdd_id, True
        )
        return collect_tuples(
            snapshot.enrich(records_df, {"id": "id"}), "id", "version"
        )

    unchanged_rows = [(None, None), ("", None), ("a", 1), ("a", 1)]
    assert apply_and_enrich() == [
        *unchanged_rows,
        ("b", 2),
        ("b", 2),
        ("b", 3),
        ("b", 3),
        ("c", 4),
    ]
    changes = (2, 1, "b", False, 7), (1, 1, "b", False, 6), (3, 2, "c", True, None)
    assert apply_and_enrich(*changes) == [
        *unchanged_rows,
        ("b", 7),
        ("b", 7),
        ("c", None),
    ]
    cache.release()
    assert persisted_rdd_ids(spark) <= baseline_ids


def test_adaptive_ttl_halves_on_change_and_doubles_when_unchanged():
    policy = Adaptive(400, shortest=100, longest=800)
    now = 0
    ttls = []
    policy.loaded(now)
    for changed in [True, True, True, False, False, False, False]:
        now += policy.lifetime_seconds + 1
        assert policy.is_due(now, SettableValue(changed)) == changed
        ttls.append(policy.lifetime_seconds)
    assert ttls == [200, 100, 100, 200, 400, 800, 800]


@given(st.lists(st.tuples(st.integers(1, 5000), st.booleans())))
def test_adaptive_cache_staleness_never_exceeds_ttl(steps):
    policy, now, stale_since = Adaptive(), 0, None
    policy.loaded(now)
    for elapsed_seconds, table_changed in steps:
        if table_changed and stale_since is None:
            stale_since = now
        now += elapsed_seconds
        if policy.is_due(now, SettableValue(stale_since is not None)):
            policy.loaded(now)
            stale_since = None
        assert stale_since is None or now - stale_since <= policy.lifetime_seconds


def test_rejects_invalid_ttls():
    with pytest.raises(SettingsError):
        Expiring(-1)
    with pytest.raises(SettingsError):
        Adaptive(60, shortest=120)


def test_memory_pressure_evicts_cached_dimension_until_it_fits(
    new_cache, monkeypatch, caplog
):
    total, used = 10**9, SettableValue()
    patch_target = "millrace.streaming.cache.storage_memory"
    monkeypatch.setattr(patch_target, lambda spark: StorageMemory(total, used()))
    cache = new_cache(Pinned(), max_memory_pct=50)
    cached_states = []
    for used.value in (total // 2, total // 2 + 1, total // 2 - 1, total // 4):
        cache.snapshot()
        cached_states.append(cache.is_holding)
    assert cached_states == [True, False, False, True]
    assert caplog.text.count("Falling back to uncached reads") == 1
