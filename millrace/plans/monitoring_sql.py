"""DuckDB reference queries that compute the expected results of the monitoring plans.

The ``EXACT_*`` queries return exact values for plans that compute approximations.
"""

from millrace.plans.dataset_sql import period_start_sql

HOURLY_MATCH_RATES = f"""
SELECT {period_start_sql("arrived_at", 3600)} AS hour_start, producer, count(*) AS records,
       count(e.id) AS matched, count(*) - count(r.id) AS null_ids,
       count(r.id) - count(e.id) AS unmatched,
       count(DISTINCT r.id) FILTER (e.id IS NULL) AS unmatched_ids,
       count(e.id) / count(*) AS match_rate
FROM stream_records r LEFT JOIN (SELECT DISTINCT id FROM entities) e ON r.id = e.id
GROUP BY ALL"""

SEGMENT_TOTALS_PER_WINDOW = f"""
SELECT {period_start_sql("r.ts", 600)} AS window_start, segment, count(*) AS joined_rows,
       sum(r.value)::BIGINT AS value_sum, max(r.value) AS value_max
FROM stream_records r LEFT JOIN entities e ON r.id = e.id
WHERE abs(epoch_us(r.ts) - epoch_us(arrived_at)) <= 3600000000
GROUP BY ALL"""

TOTALS_PER_ID = """
SELECT id, count(*) AS records, sum(value)::BIGINT AS value_sum,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM stream_records WHERE id IS NOT NULL GROUP BY id"""

LATENESS_BANDS_PER_PRODUCER = """
WITH bands AS (
    SELECT producer, (epoch_us(arrived_at) - epoch_us(ts)) / 1e6 AS delay,
           CASE WHEN ts IS NULL THEN 'unknown' WHEN delay < 0 THEN 'future'
                WHEN delay <= 60 THEN 'minute' WHEN delay <= 600 THEN 'ten_minutes'
                WHEN delay <= 3600 THEN 'hour' ELSE 'later' END AS band
    FROM stream_records)
SELECT producer, band, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY producer) AS record_share,
       max(delay) AS max_delay_seconds
FROM bands GROUP BY producer, band"""

PRODUCER_INACTIVITY_GAPS = """
SELECT producer, arrived_at AS silent_from,
       lead(arrived_at) OVER (PARTITION BY producer ORDER BY arrived_at) AS resumed_at
FROM (SELECT DISTINCT producer, arrived_at FROM stream_records WHERE producer IS NOT NULL)
QUALIFY epoch_us(coalesce(resumed_at, (SELECT max(arrived_at) FROM stream_records)))
        - epoch_us(silent_from) > 900000000"""

EXACT_HOURLY_ID_COUNTS = f"""
WITH hourly AS (SELECT {period_start_sql("arrived_at", 3600)} AS hour_start, id FROM stream_records)
SELECT hour_start, count(*) AS records, count(DISTINCT id) AS hour_ids,
       (SELECT count(DISTINCT id) FROM hourly WHERE hour_start <= h.hour_start) AS ids_so_far
FROM hourly h GROUP BY hour_start"""

EXACT_ID_OVERLAP = """
SELECT producer, count(DISTINCT id) AS stream_ids,
       (SELECT count(DISTINCT id) FROM entities) AS dim_ids,
       count(DISTINCT id) FILTER (id IN (SELECT id FROM entities)) AS shared_ids
FROM stream_records GROUP BY producer"""
