"""Batch maintenance jobs for keyed tables: bulk upserts and repairs of stored data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
    when,
)

from millrace.execution import is_tiny, materialize_if_large
from millrace.functions.columns import all_not_null, column, columns
from millrace.operators.enrich import PREFIX
from millrace.operators.keyed import last_per_key
from millrace.operators.ordered import with_running_aggregates
from millrace.operators.replica import reconcile, stamp
from millrace.operators.skew import hot_keys, lookup_join
from millrace.operators.versions import ChangeLog
from millrace.sinks.keyed_table import KeyedTable
from millrace.workspace import materialize

MATCH_STATE = "match_state"
REPAIRED = "repaired"

_COPIES_PER_ARRAY = 10_000


def merge_batch(
    collection: KeyedTable,
    batch: DataFrame,
    order_by: Sequence[str],
    content_cols: Sequence[str],
) -> int:
    """Upsert the batch's latest row per key, and return the number of documents written.

    Each row is stored with an ``outcome``: 'inserted', 'updated', or 'unchanged' if its
    ``content_cols`` match the existing document. Rows with a null key are skipped.
    """
    keys = collection.keys
    new_content = struct(*columns(content_cols))
    latest = last_per_key(batch, keys, order_by).filter(all_not_null(keys))
    existing = collection.read().select(*columns(keys), new_content.alias("_old"))
    old_content = col("_old")
    outcome = (
        when(old_content.isNull(), "inserted")
        .when(old_content == new_content, "unchanged")
        .otherwise("updated")
    )
    merged = latest.join(existing, keys, "left").withColumn("outcome", outcome)
    return collection.write(merged.drop("_old"))


def repair_replica(
    collection: KeyedTable,
    source: DataFrame,
    order_by: Sequence[str],
    content_cols: Sequence[str],
) -> int:
    """Reconcile a collection with its source, writing only the documents that are out of sync.

    Missing and mismatched documents are rewritten, stamped and tagged with their ``problem``;
    extra documents are deleted. Returns the total across all three, which is 0 on a second call.
    """
    discrepancies = reconcile(
        source, collection.read(), collection.keys, order_by, content_cols
    )
    identity_cols = [
        name for name in [*collection.keys, *order_by] if name not in content_cols
    ]
    repairs = stamp(
        discrepancies.select(*columns(identity_cols), "expected.*", "problem")
    )
    return collection.write(repairs, delete_if=col("problem") == "extra")


def with_match_state(
    enriched: DataFrame, key: str = "id", prefix: str = PREFIX
) -> DataFrame:
    """Mark enriched rows as 'matched' or 'unmatched', for ``repair_unmatched``."""
    is_matched = column(prefix + key).isNotNull()
    return enriched.withColumn(
        MATCH_STATE, when(is_matched, "matched").otherwise("unmatched")
    )


def repair_unmatched(
    table: KeyedTable, late_rows: DataFrame, prefix: str = PREFIX
) -> int:
    """Backfill the dimension columns of unmatched rows from late-arriving dimension rows.

    Backfilled rows are marked 'repaired'; all others are unchanged. Only keys with a row to repair
    are rewritten, so a second call writes nothing. Returns the number of rows rewritten.

    Args:
        table: Enriched rows with a ``match_state``, keyed by the join key, with ``repeated_keys``.
        late_rows: At most one dimension row per key, with unprefixed column names.
    """
    dim_cols = [prefix + name for name in late_rows.columns]
    is_unmatched = col(MATCH_STATE) == "unmatched"
    unmatched_keys = (
        table.read().filter(is_unmatched).select(columns(table.keys)).distinct()
    )
    late_matches = materialize(
        late_rows.join(unmatched_keys, table.keys, "left_semi"), "repairs"
    )
    late_aliases = {name: f"_late_{name}" for name in dim_cols}
    repaired = lookup_join(
        table.lookup(late_matches),
        late_matches.toDF(*late_aliases.values()),
        {key: late_aliases[prefix + key] for key in table.keys},
    ).withColumns(
        {
            name: when(is_unmatched, column(late_aliases[name])).otherwise(column(name))
            for name in dim_cols
        }
        | {MATCH_STATE: when(is_unmatched, "repaired").otherwise(col(MATCH_STATE))}
    )
    return table.write(repaired.drop(*late_aliases.values()))


def repair_stale(
    table: KeyedTable,
    snapshot: DataFrame,
    changes: DataFrame,
    change_log: ChangeLog = ChangeLog(),
    prefix: str = PREFIX,
) -> int:
    """Re-enrich stored records whose dimension row changed between load time and batch time.

    Each stale record becomes one ``repaired`` row, using its key's latest change as of
    ``batch_clock``. Only stale rows are rewritten, so a second call writes nothing. Returns the
    number of rows written.

    Args:
        table: Rows with an ``Enricher``'s provenance and all dimension columns prefixed, keyed by
            the join key and ``batch_clock``, with ``repeated_keys``.
        snapshot: The dimension before any change, with the columns that were joined.
    """
    table.prepare(table.read().withColumn(REPAIRED, lit(False)))
    unrepaired = (
        table.read()
        .filter(f"{REPAIRED} IS NOT TRUE")
        .filter(all_not_null([change_log.key]))
    )
    stale_keys = materialize(
        _missed_changes(unrepaired, snapshot, changes, change_log), "stale"
    )
    dim_cols = {prefix + name: name for name in snapshot.columns}
    stale_rows = materialize_if_large(
        table.lookup(stale_keys).drop(*dim_cols), "outdated"
    )
    join_keys = {key: f"_stale_{key}" for key in table.keys}
    row_counts = stale_rows.groupBy(columns(stale_rows.columns)).agg(
        count("*").alias("_rows")
    )
    skewed_keys = hot_keys(stale_rows, table.keys, unless=is_tiny)
    records = lookup_join(
        row_counts,
        stale_keys.withColumnsRenamed(join_keys),
        join_keys,
        left_hot=skewed_keys,
    )

    # Each record is stored once per match, so dividing by the join fan-out gives the record count.
    n_copies = expr("_rows DIV _matches")
    chunk_size = lit(_COPIES_PER_ARRAY)
    records = records.withColumn(
        "_copy", explode(sequence(lit(1), n_copies, chunk_size))
    )
    copy_ids = sequence("_copy", least(col("_copy") + chunk_size - 1, n_copies))
    change = when(
        ~col("_change")[change_log.delete_flag].eqNullSafe(True), col("_change")
    )
    repaired = records.withColumn("_copy", explode(copy_ids)).withColumn(
        REPAIRED, lit(True)
    )
    updated_cols = [
        change[name].alias(alias)
        for alias, name in dim_cols.items()
        if name in changes.columns
    ]
    return table.write(repaired.select(*columns(stale_rows.columns), *updated_cols))


def _missed_changes(
    enriched: DataFrame, snapshot: DataFrame, changes: DataFrame, change_log: ChangeLog
) -> DataFrame:
    """Find each stale key and ``batch_clock``, its missed ``_change`` and fan-out ``_matches``."""
    key = column(change_log.key)
    change_time = column(change_log.time)
    other_cols = [name for name in changes.columns if name not in change_log.order]
    commits = changes.select(
        key,
        change_time.alias("_at"),
        struct(columns([*change_log.order, *other_cols])).alias("_change"),
    )
    from_cache = enriched.filter("loaded_at < batch_clock")
    batches = from_cache.select(
        key, col("batch_clock").alias("_at"), "loaded_at"
    ).distinct()
    timeline = batches.unionByName(commits, allowMissingColumns=True)
    committed_at = col("_change")[change_log.time]
    loaded_at = col("loaded_at")
    aggregates = {"_change": (F.max, col("_change")), "_first": (F.min, committed_at)}
    # A key has one entry per batch, so only its changes can skew the timeline.
    skewed_keys = hot_keys(commits, [change_log.key])
    as_of = with_running_aggregates(
        timeline, [change_log.key], ["_at", "loaded_at"], aggregates, hot=skewed_keys
    )
    snapshot_counts = snapshot.groupBy(key.alias("_of")).agg(
        count("*").alias("_initial")
    )
    stale = lookup_join(
        as_of.filter(committed_at > loaded_at),
        snapshot_counts,
        {change_log.key: "_of"},
        left_hot=(),
    )
    n_matches = coalesce(when(col("_first") > loaded_at, col("_initial")), lit(1))
    return stale.select(
        key, expr("_at AS batch_clock"), "_change", n_matches.alias("_matches")
    )
