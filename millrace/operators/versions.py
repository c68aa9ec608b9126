"""Derive a dimension's state, history and diffs from an initial snapshot and a change log."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from millrace.functions.columns import column, columns
from millrace.operators.enrich import PREFIX, check_join_keys, resolve_dimension_names
from millrace.operators.keyed import last_per_key
from millrace.operators.ordered import with_running_aggregates
from millrace.operators.skew import hot_keys, lookup_join


@dataclass(frozen=True)
class ChangeLog:
    """The metadata column names of a change data capture (CDC) log.

    Each change is a delete or an upsert that replaces all rows for its key. Changes are applied in
    order of ``time``, then ``position``. All other columns in the log are dimension attributes.
    """

    key: str = "id"
    time: str = "committed_at"
    position: str = "change_id"
    delete_flag: str = "is_delete"

    @property
    def order(self) -> list[str]:
        """The sort columns that define the order in which changes are applied."""
        return [self.time, self.position]

    @property
    def is_delete(self) -> Column:
        """True for a change that deletes its key; never null."""
        return column(self.delete_flag).eqNullSafe(True)

    def last_changes(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change for each key, which fully determines its state."""
        return last_per_key(changes_df, self.key, self.order)


def _align_to_snapshot_schema(
    changes_df: DataFrame, snapshot_df: DataFrame
) -> list[Column]:
    """Project the change log onto the snapshot schema, filling missing columns with null."""
    change_cols = changes_df.columns
    return [
        (
            column(f.name)
            if f.name in change_cols
            else lit(None).cast(f.dataType).alias(f.name)
        )
        for f in snapshot_df.schema
    ]


def apply_changes(
    snapshot_df: DataFrame, changes_df: DataFrame, log: ChangeLog = ChangeLog()
) -> DataFrame:
    """Apply all upserts and deletes to the snapshot, keeping the snapshot's columns."""
    # Both branches read even the key from the aggregated struct, so Spark scans and shuffles the
    # log only once.
    latest_change = max_by(
        struct(columns(changes_df.columns)), struct(columns(log.order))
    )
    latest_df = (
        changes_df.groupBy(column(log.key))
        .agg(latest_change.alias("_last"))
        .select("_last.*")
    )
    changed_keys_df = latest_df.select(column(log.key).alias("_changed"))
    unchanged_df = lookup_join(
        snapshot_df, changed_keys_df, {log.key: "_changed"}, "left_anti"
    )
    upserts_df = latest_df.filter(~log.is_delete)
    return unchanged_df.unionByName(
        upserts_df.select(_align_to_snapshot_schema(changes_df, snapshot_df))
    )


def build_version_history(
    snapshot_df: DataFrame, changes_df: DataFrame, log: ChangeLog = ChangeLog()
) -> DataFrame:
    """Build the SCD Type 2 history of each key, with ``valid_from`` and ``valid_to`` columns.

    Open-ended bounds are null. Versions superseded within the same commit were never visible and
    are excluded.
    """
    commit_time = column(log.time)
    first_changes_df = changes_df.groupBy(column(log.key).alias("_changed")).agg(
        F.min(commit_time).alias("valid_to")
    )
    initial_versions_df = lookup_join(
        snapshot_df, first_changes_df, {log.key: "_changed"}
    ).drop("_changed")
    descending_order = [sort_col.desc() for sort_col in columns(log.order)]
    later_versions_df = (
        with_running_aggregates(
            changes_df, [log.key], descending_order, {"valid_to": (F.min, commit_time)}
        )
        .filter(~log.is_delete & ~commit_time.eqNullSafe(col("valid_to")))
        .select(
            *_align_to_snapshot_schema(changes_df, snapshot_df),
            column(log.position),
            commit_time.alias("valid_from"),
            "valid_to",
        )
    )
    versions_df = later_versions_df.unionByName(
        initial_versions_df, allowMissingColumns=True
    )
    return versions_df.withColumn("is_current", col("valid_to").isNull())


def get_keys_changed_since(
    snapshot_df: DataFrame,
    changes_df: DataFrame,
    since: datetime,
    log: ChangeLog = ChangeLog(),
) -> DataFrame:
    """Return keys whose distinct rows differ between the state at ``since`` and the latest state.

    Only keys with a later change can differ, so the full latest state is never built. Returns the
    key, ``change_type`` ('added', 'removed' or 'changed'), ``old_rows`` and the struct ``new``.
    """
    in_baseline = column(log.time) <= lit(since)
    row = struct(*columns(snapshot_df.columns))
    baseline_df = (
        apply_changes(snapshot_df, changes_df.filter(in_baseline), log)
        .join(
            changes_df.filter(~in_baseline).select(column(log.key)).distinct(),
            log.key,
            "left_semi",
        )
        .groupBy(column(log.key))
        .agg(
            count("*").alias("old_rows"),
            F.min(row).alias("_least"),
            F.max(row).alias("_most"),
        )
    )
    latest_df = log.last_changes(changes_df.filter(~in_baseline)).select(
        column(log.key),
        when(
            ~log.is_delete, struct(*_align_to_snapshot_schema(changes_df, snapshot_df))
        ).alias("new"),
    )
    new_row = col("new")
    change_type = (
        when(isnull("old_rows"), "added")
        .when(new_row.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        latest_df.join(baseline_df, log.key, "left")
        .filter(~(new_row.eqNullSafe(col("_least")) & new_row.eqNullSafe(col("_most"))))
        .select(
            column(log.key),
            change_type.alias("change_type"),
            coalesce("old_rows", lit(0)).alias("old_rows"),
            new_row,
        )
    )


def enrich_as_of(
    records_df: DataFrame,
    snapshot_df: DataFrame,
    changes_df: DataFrame,
    as_of_time: Column,
    log: ChangeLog = ChangeLog(),
    prefix: str = PREFIX,
) -> DataFrame:
    """Enrich each record with a point-in-time join to the dimension at its ``as_of_time``.

    Records and changes are unioned into one timeline per key, and each record takes the latest
    preceding change. A range join on validity intervals would instead pair all of a key's records
    with all of its versions. Adds the prefixed dimension columns and the matched change's position.
    """
    check_join_keys(records_df, snapshot_df, {log.key: log.key})
    rename_map = resolve_dimension_names(
        [*records_df.columns, log.position], snapshot_df.columns, prefix, True
    )
    version = when(
        ~log.is_delete, struct(*_align_to_snapshot_schema(changes_df, snapshot_df))
    )
    commits_df = changes_df.filter(column(log.key).isNotNull()).select(
        column(log.key),
        column(log.time).alias("_at"),
        struct(*columns(log.order), version.alias("_row")).alias("_change"),
        lit(False).alias("_is_record"),
    )
    timeline_df = records_df.withColumns(
        {"_at": as_of_time, "_is_record": lit(True)}
    ).unionByName(commits_df, allowMissingColumns=True)
    hot_hashes = hot_keys(timeline_df, [log.key])
    change = col("_change")
    forward_filled_df = with_running_aggregates(
        timeline_df,
        [log.key],
        ["_at", "_is_record"],
        {"_change": (F.max, change)},
        hot=hot_hashes,
    )
    joined_df = lookup_join(
        forward_filled_df.filter("_is_record"),
        snapshot_df.toDF(*rename_map.values()),
        {log.key: rename_map[log.key]},
        where=change.isNull(),
        left_hot=hot_hashes,
        right_hot=None,
    )
    return joined_df.select(
        *columns(records_df.columns),
        *(
            coalesce(column(new), change["_row"][old]).alias(new)
            for old, new in rename_map.items()
        ),
        change[log.position].alias(log.position),
    )
