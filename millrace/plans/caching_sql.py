"""Expected results of the caching plans, as DuckDB SQL over the same input tables."""

from millrace.plans.dataset_sql import CUTOVER, period_start_sql

_EXPIRED = "epoch(b.batch_clock) - epoch(s.loaded_at) > 3600"

_BATCHES = f"""
WITH RECURSIVE records AS (
    SELECT *, {period_start_sql("arrived_at", 1800, shift=1800)} AS batch_clock FROM stream_records),
batches AS (
    SELECT batch_clock, row_number() OVER (ORDER BY batch_clock) AS n,
           (SELECT max(committed_at) FROM entity_changes WHERE committed_at <= batch_clock)
               AS last_commit
    FROM (SELECT DISTINCT batch_clock FROM records))"""

_ADAPTIVE_SCHEDULE = f"""{_BATCHES},
schedule AS (
    SELECT n, batch_clock, batch_clock AS loaded_at, batch_clock AS checked_at,
           3600::DOUBLE AS lifetime_seconds
    FROM batches WHERE n = 1
    UNION ALL
    SELECT n, batch_clock, if(due AND changed, batch_clock, loaded_at),
           if(due, batch_clock, checked_at),
           CASE WHEN NOT due THEN lifetime_seconds
                WHEN changed THEN greatest(lifetime_seconds / 2, 900)
                ELSE least(lifetime_seconds * 2, 14400) END
    FROM (
        SELECT b.n, b.batch_clock, loaded_at, checked_at, lifetime_seconds,
               epoch(b.batch_clock) - epoch(checked_at) > lifetime_seconds AS due,
               last_commit > loaded_at AS changed
        FROM schedule s JOIN batches b ON b.n = s.n + 1))"""


def _build_schedule_sql(reload_condition: str) -> str:
    """Build the cache reload schedule from a condition on batch ``b`` and previous batch ``s``."""
    return f"""{_BATCHES},
schedule AS (
    SELECT n, batch_clock, batch_clock AS loaded_at FROM batches WHERE n = 1
    UNION ALL
    SELECT b.n, b.batch_clock, CASE WHEN {reload_condition} THEN b.batch_clock ELSE s.loaded_at END
    FROM schedule s JOIN batches b ON b.n = s.n + 1)"""


def _build_enrichment_sql(
    schedule_sql: str, extra_columns: str = "batch_clock, loaded_at"
) -> str:
    return f"""{schedule_sql},
loads AS (SELECT DISTINCT loaded_at FROM schedule),
in_force AS (
    SELECT * FROM loads JOIN entity_changes ON committed_at <= loaded_at
    QUALIFY row_number() OVER (
        PARTITION BY loaded_at, id ORDER BY committed_at DESC, change_id DESC) = 1),
scheduled AS (SELECT * FROM records JOIN schedule USING (batch_clock))
SELECT record_id, r.id, r.value, e.id AS dim_id, e.value AS dim_value, e.segment AS dim_segment,
       {extra_columns}
FROM (FROM scheduled ANTI JOIN in_force USING (loaded_at, id)) r
LEFT JOIN entities e ON r.id = e.id
UNION ALL
SELECT record_id, id, r.value, if(is_delete, NULL, id), if(is_delete, NULL, c.value),
       if(is_delete, NULL, c.segment), {extra_columns}
FROM scheduled r JOIN in_force c USING (loaded_at, id)"""


RECORDS_FROM_FIRST_LOAD = _build_enrichment_sql(_build_schedule_sql("false"))
RECORDS_FROM_FRESH_LOADS = _build_enrichment_sql(
    _build_schedule_sql("true"), "batch_clock"
)
RECORDS_FROM_HOURLY_LOADS = _build_enrichment_sql(_build_schedule_sql(_EXPIRED))
RECORDS_FROM_LOADS_ON_CHANGE = _build_enrichment_sql(
    _build_schedule_sql("b.last_commit > s.loaded_at")
)
RECORDS_WITH_FALLBACK = _build_enrichment_sql(
    _build_schedule_sql(f"{_EXPIRED} OR b.batch_clock > {CUTOVER}")
)
RECORDS_FROM_ADAPTIVE_LOADS = _build_enrichment_sql(
    _ADAPTIVE_SCHEDULE, "batch_clock, loaded_at, lifetime_seconds"
)

STALE_RECORDS_PER_BATCH = f"""{_build_schedule_sql(_EXPIRED)},
judged AS (
    SELECT batch_clock, loaded_at, id,
           (SELECT min(committed_at) FROM entity_changes c
            WHERE c.id = r.id AND committed_at > loaded_at AND committed_at <= batch_clock)
               AS missed
    FROM records r JOIN schedule USING (batch_clock))
SELECT batch_clock, loaded_at, count(*) AS records, count(missed) AS stale_records,
       count(DISTINCT id) FILTER (missed IS NOT NULL) AS stale_ids, min(missed) AS oldest_missed
FROM judged GROUP BY ALL"""

# Excludes the measured duration column.
BATCH_SIZES_PER_CACHE_MODE = f"""{_build_schedule_sql(_EXPIRED)},
sizes AS (
    SELECT n - 1 AS batch_no, batch_clock, count(*) AS input_rows,
           sum(coalesce(copies, 1))::BIGINT AS output_rows, loaded_at < batch_clock AS cache_hit
    FROM records JOIN schedule USING (batch_clock)
    LEFT JOIN (SELECT id, count(*) AS copies FROM entities GROUP BY id) USING (id)
    GROUP BY n, batch_clock, loaded_at)
SELECT 'cached' AS cache_mode, * FROM sizes
UNION ALL
SELECT 'uncached', * REPLACE (false AS cache_hit) FROM sizes"""

# Excludes the memory measurements and the cache mode derived from them.
ROWS_PER_MEMORY_THRESHOLD = f"""
SELECT unnest([80, 0]) AS threshold_pct, batch_clock, output_rows
FROM ({BATCH_SIZES_PER_CACHE_MODE}) WHERE cache_mode = 'cached'"""

_IS_STALE = """EXISTS (
    FROM entity_changes c
    WHERE c.id = r.id AND committed_at > loaded_at AND committed_at <= batch_clock)"""

RECORDS_AFTER_STALE_REPAIR = f"""
WITH held AS ({RECORDS_FROM_HOURLY_LOADS}),
fresh AS (
    FROM ({RECORDS_FROM_FRESH_LOADS})
    JOIN (SELECT DISTINCT batch_clock, loaded_at FROM held) USING (batch_clock))
SELECT *, false AS repaired FROM held r WHERE NOT {_IS_STALE}
UNION ALL
SELECT *, true FROM fresh r WHERE {_IS_STALE}"""
