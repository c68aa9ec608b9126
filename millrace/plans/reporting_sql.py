"""DuckDB reference queries that compute the expected results of the reporting plans."""

from millrace.plans.dataset_sql import period_start_sql

_LOG = """
WITH RECURSIVE log AS (
    SELECT * FROM (SELECT DISTINCT * FROM batch_log) LEFT JOIN job_runs USING (run_id))"""

_USAGE = f"""{_LOG},
spans AS (
    SELECT workload, cache_mode,
           (epoch_us(max(started_at)) - epoch_us(min(started_at))) / 3600e6 AS hours
    FROM log GROUP BY workload, cache_mode, run_id),
usage AS (
    SELECT workload, cache_mode,
           avg(cpu_pct) FILTER (isfinite(cpu_pct)) AS cpu_pct,
           avg(memory_pct) FILTER (isfinite(memory_pct)) AS memory_pct,
           count(*) FILTER (NOT cache_hit) / nullif(hours, 0) AS loads_per_hour,
           coalesce(sum(bytes_read), 0) / 1e9 / nullif(hours, 0) AS gb_per_hour
    FROM log
    JOIN (SELECT workload, cache_mode, sum(hours) AS hours FROM spans GROUP BY ALL)
        USING (workload, cache_mode)
    GROUP BY workload, cache_mode, hours)"""


def _pivot_cache_modes_sql(source_table: str, metric_col: str) -> str:
    """Build CTEs that pivot cache modes into columns, with one row per workload and metric."""
    return f"""
figures AS (
    FROM {source_table} UNPIVOT INCLUDE NULLS (
        figure FOR {metric_col} IN (COLUMNS(* EXCLUDE (workload, cache_mode))))),
both_sides AS (
    SELECT workload, {metric_col}, u.figure AS uncached, c.figure AS cached
    FROM figures u JOIN figures c USING (workload, {metric_col})
    WHERE u.cache_mode = 'uncached' AND c.cache_mode = 'cached')"""


# Reference data for validating the estimates and models.
ATTEMPTS_WITH_RUNS = f"{_LOG} SELECT * FROM log"

BATCH_TIMES_PER_RUN = f"""{_LOG}
SELECT run_id, cache_mode, count(*) AS batches, avg(duration_ms) AS avg_ms,
       min(duration_ms) AS min_ms, max(duration_ms) AS max_ms,
       quantile_cont(duration_ms::DOUBLE, 0.95) AS p95_ms
FROM log WHERE NOT failed AND duration_ms IS NOT NULL GROUP BY ALL"""

HOURLY_THROUGHPUT = f"""{_LOG}
SELECT run_id, {period_start_sql("started_at", 3600)} AS hour_start, count(*) AS batches,
       coalesce(sum(input_rows), 0)::BIGINT AS records,
       1000 * sum(input_rows) FILTER (duration_ms IS NOT NULL)
           / nullif(sum(duration_ms) FILTER (input_rows IS NOT NULL), 0) AS records_per_second
FROM log WHERE NOT failed GROUP BY ALL"""

OVERRUNS_PER_RUN = f"""{_LOG},
batches AS (
    SELECT run_id, trigger_seconds, 1000 * trigger_seconds::BIGINT AS interval_ms,
           sum(duration_ms)::BIGINT AS busy_ms
    FROM log WHERE trigger_seconds > 0 AND duration_ms IS NOT NULL
    GROUP BY run_id, trigger_seconds, batch_no)
SELECT run_id, trigger_seconds, count(*) AS batches,
       count(*) FILTER (busy_ms > interval_ms) AS overruns,
       greatest(max(busy_ms - interval_ms), 0) AS worst_overrun_ms,
       avg(busy_ms / interval_ms) AS utilisation
FROM batches GROUP BY run_id, trigger_seconds"""

SPEED_BY_CACHE_MODE = f"""{_LOG},
speeds AS (
    SELECT workload, cache_mode, avg(duration_ms) AS avg_ms, min(duration_ms)::DOUBLE AS min_ms,
           max(duration_ms)::DOUBLE AS max_ms, quantile_cont(duration_ms::DOUBLE, 0.95) AS p95_ms,
           1000 * sum(input_rows) / nullif(sum(duration_ms), 0) AS records_per_second
    FROM log WHERE NOT failed AND duration_ms IS NOT NULL AND input_rows IS NOT NULL GROUP BY ALL),
{_pivot_cache_modes_sql("speeds", "metric")}
SELECT *, 100 * if(metric = 'records_per_second', cached - uncached, uncached - cached)
              / nullif(uncached, 0) AS improvement_pct
FROM both_sides"""

RESOURCES_BY_CACHE_MODE = f"""{_USAGE},
{_pivot_cache_modes_sql("usage", "metric")}
SELECT *, if(metric IN ('cpu_pct', 'memory_pct'), cached - uncached,
             100 * (cached - uncached) / nullif(uncached, 0)) AS difference
FROM both_sides"""

COSTS_BY_CACHE_MODE = f"""{_USAGE},
costs AS (
    SELECT workload, cache_mode, 0.02 * loads_per_hour AS storage, 0.02 * gb_per_hour AS network,
           if(cache_mode = 'cached', 15, 20)::DOUBLE AS compute,
           storage + network + compute AS total
    FROM usage WHERE loads_per_hour IS NOT NULL),
{_pivot_cache_modes_sql("costs", "factor")}
SELECT *, 100 * (uncached - cached) / nullif(uncached, 0) AS savings_pct FROM both_sides"""

CACHE_HITS_PER_RUN = """
SELECT run_id, cache_mode, count(*) FILTER (cache_hit) AS hits,
       count(*) FILTER (NOT cache_hit) AS loads, count(attempt) - count(cache_hit) AS unreported,
       hits / nullif(hits + loads, 0) AS hit_rate
FROM job_runs LEFT JOIN (SELECT DISTINCT * FROM batch_log) USING (run_id)
GROUP BY run_id, cache_mode"""

CACHE_LOADS = f"""{_LOG},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY batch_no, attempt) AS n,
           count(*) OVER (PARTITION BY run_id) AS total
    FROM log WHERE cache_mode = 'cached' AND cache_hit IS NOT NULL)
SELECT run_id, batch_no, attempt, started_at AS loaded_at,
       lag(started_at) OVER run AS previous_load_at,
       CASE WHEN row_number() OVER run = 1 THEN 'first' WHEN attempt > 1 THEN 'restart'
            ELSE 'expiry' END AS cause,
       coalesce(lead(n) OVER run, total + 1) - n - 1 AS hits_served,
       table_version <> lag(table_version) OVER run AS table_changed
FROM numbered WHERE NOT cache_hit WINDOW run AS (PARTITION BY run_id ORDER BY n)"""

LOADS_AND_STALE_BATCHES_PER_TTL = f"""{_LOG},
batches AS MATERIALIZED (
    SELECT run_id, epoch_us(started_at) AS micros, table_version,
           row_number() OVER (PARTITION BY run_id ORDER BY started_at, batch_no, attempt) AS n
    FROM log WHERE NOT failed AND table_version IS NOT NULL),
walk AS (
    SELECT run_id, unnest([60, 300, 900, 3600, 14400]) AS lifetime_seconds, n, true AS is_load,
           micros AS load_micros, table_version AS held_version, table_version
    FROM batches WHERE n = 1
    UNION ALL
    SELECT b.run_id, lifetime_seconds, b.n,
           b.micros - load_micros > lifetime_seconds * 1000000::BIGINT AS expired,
           if(expired, b.micros, load_micros), if(expired, b.table_version, held_version),
           b.table_version
    FROM walk w JOIN batches b ON b.run_id = w.run_id AND b.n = w.n + 1)
SELECT run_id, lifetime_seconds, count(*) AS batches, count(*) FILTER (is_load) AS loads,
       count(*) FILTER (table_version <> held_version) AS stale_batches
FROM walk GROUP BY ALL"""

MEMORY_PRESSURE_PERIODS = f"""{_LOG},
numbered AS (
    SELECT *, count(*) FILTER (memory_pct <= 80)
                  OVER (PARTITION BY run_id ORDER BY batch_no, attempt) AS spell
    FROM log WHERE NOT isnan(memory_pct))
SELECT run_id, min(batch_no) AS first_batch,
       first(attempt ORDER BY batch_no, attempt) AS first_attempt, max(batch_no) AS last_batch,
       first(started_at ORDER BY batch_no, attempt) AS began_at, count(*) AS attempts,
       count(*) FILTER (failed) AS failures, max(memory_pct) AS peak_pct
FROM numbered WHERE memory_pct > 80 GROUP BY run_id, spell HAVING count(*) >= 3"""

FAILED_BATCHES = f"""{_LOG},
failures AS (
    SELECT run_id, batch_no, count(*) AS failures, min(attempt) AS first_attempt,
           first(started_at ORDER BY attempt) AS failed_at,
           first(error_text ORDER BY attempt) AS first_error
    FROM log WHERE failed GROUP BY ALL),
recoveries AS (
    SELECT *, (SELECT first(started_at ORDER BY attempt) FROM log
               WHERE run_id = f.run_id AND batch_no = f.batch_no AND attempt > first_attempt
                   AND NOT failed) AS recovered_at
    FROM failures f)
SELECT run_id, batch_no, failures, failed_at, first_error, recovered_at IS NOT NULL AS recovered,
       (epoch_us(recovered_at) - epoch_us(failed_at)) / 1e6 AS recovery_seconds
FROM recoveries"""
