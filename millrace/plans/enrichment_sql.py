"""Expected results of the enrichment plans, as DuckDB SQL over the same input tables."""

from millrace.plans.dataset_sql import CUTOVER, LATEST_CHANGES, period_start_sql

_DIM_COLUMNS = "e.id AS dim_id, e.value AS dim_value, e.segment AS dim_segment"

RECORDS_WITH_ENTITIES = """
SELECT r.*, e.id AS dim_id, e.value AS dim_value, e.ts AS dim_ts, e.* EXCLUDE (id, value, ts)
FROM stream_records r LEFT JOIN entities e ON r.id = e.id"""

RECORDS_WITH_SEGMENTS = f"""
SELECT record_id, r.id, r.value, r.ts, {_DIM_COLUMNS}
FROM stream_records r LEFT JOIN entities e ON r.id = e.id"""

EVENTS_WITH_CUSTOMERS = """
SELECT event_id, ts, user_id, event_type, value, c_custkey, c_name, c_mktsegment, n_name
FROM events LEFT JOIN customer ON user_id = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
"""

RECORDS_WITH_ENTITIES_AND_FEEDS = """
SELECT record_id, r.id, r.value, r.producer, r.kind, e.id AS dim_id, e.segment AS dim_segment,
       unit, team
FROM stream_records r
LEFT JOIN entities e ON r.id = e.id
LEFT JOIN feed_catalog f ON r.producer = f.producer AND r.kind = f.kind"""

RECORDS_WITH_LATEST_ENTITY = """
WITH newest AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM entities
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY ts DESC NULLS LAST, value DESC NULLS LAST, segment DESC NULLS LAST) = 1)
SELECT record_id, r.id, r.value, e.value AS dim_value, e.ts AS dim_ts, e.segment AS dim_segment,
       coalesce(copies, 0) AS dim_rows
FROM stream_records r LEFT JOIN newest e ON r.id = e.id"""

_MATCH_KEY = r"nullif(nfc_normalize(lower(trim(id, E' \t\r\n'))), '') AS match_key"

RECORDS_MATCHED_ON_NORMALIZED_KEY = f"""
SELECT record_id, r.id, r.value, r.match_key, {_DIM_COLUMNS}, r.id = e.id AS exact_match
FROM (SELECT *, {_MATCH_KEY} FROM stream_records) r
LEFT JOIN (SELECT *, {_MATCH_KEY} FROM entities) e ON r.match_key = e.match_key"""

RECORDS_AT_EVENT_TIME = """
WITH commits AS (
    SELECT * FROM entity_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY id, committed_at)),
dated AS (
    SELECT record_id, r.id, r.ts, change_id, is_delete, c.value, c.segment
    FROM stream_records r
    ASOF LEFT JOIN commits c ON r.id = c.id AND coalesce(r.ts, arrived_at) >= committed_at)
SELECT record_id, r.id, r.ts, e.id AS dim_id, e.value AS dim_value, e.segment AS dim_segment,
       change_id
FROM dated r LEFT JOIN entities e ON r.id = e.id WHERE change_id IS NULL
UNION ALL
SELECT record_id, id, ts, id, value, segment, change_id FROM dated WHERE NOT is_delete
UNION ALL
SELECT record_id, id, ts, NULL, NULL, NULL, change_id FROM dated WHERE is_delete"""

RECORDS_AFTER_REPAIR = f"""
WITH last_changes AS ({LATEST_CHANGES})
SELECT record_id, r.id, r.value, {_DIM_COLUMNS}, 'matched' AS match_state
FROM stream_records r JOIN entities e ON r.id = e.id
UNION ALL
SELECT record_id, r.id, r.value, {_DIM_COLUMNS}, if(e.id IS NULL, 'unmatched', 'repaired')
FROM (FROM stream_records ANTI JOIN entities USING (id)) r
LEFT JOIN (FROM last_changes WHERE NOT is_delete) e ON r.id = e.id"""

RECORDS_WITH_ROOT_OWNER = """
WITH RECURSIVE parents AS (
    SELECT id, min(parent_id) AS parent FROM entities WHERE id IS NOT NULL GROUP BY id),
walks AS (
    SELECT id, parent, [id] AS path FROM parents
    UNION ALL
    SELECT w.id, p.parent, list_append(path, w.parent)
    FROM walks w LEFT JOIN parents p ON w.parent = p.id
    WHERE NOT list_contains(path, w.parent)),
roots AS (SELECT id, path[-1] AS root_id, len(path) - 1 AS hops FROM walks WHERE parent IS NULL)
SELECT record_id, r.id,
       CASE WHEN p.id IS NULL THEN 'unmatched' WHEN root_id IS NULL THEN 'cycle'
            ELSE 'resolved' END AS outcome,
       root_id, hops
FROM stream_records r LEFT JOIN parents p ON r.id = p.id LEFT JOIN roots ON r.id = roots.id"""

JOIN_ROWS_PER_ID = """
WITH counts AS (
    SELECT coalesce(r.id, e.id) AS id, coalesce(r.n, 0) AS stream_rows, coalesce(e.n, 0) AS dim_rows
    FROM (SELECT id, count(*) AS n FROM stream_records GROUP BY id) r
    FULL JOIN (SELECT id, count(*) AS n FROM entities GROUP BY id) e
        ON r.id IS NOT DISTINCT FROM e.id)
SELECT *, if(id IS NULL OR dim_rows = 0, stream_rows, stream_rows * dim_rows) AS output_rows,
       CASE WHEN id IS NULL THEN 'null_key' WHEN stream_rows = 0 THEN 'unused'
            WHEN dim_rows = 0 THEN 'unmatched' WHEN dim_rows > 1 THEN 'multiplied'
            ELSE 'single' END AS finding
FROM counts"""

RECORDS_OF_TWO_RUNS = f"""
WITH changed AS (
    SELECT id, value, segment FROM entities ANTI JOIN entity_changes USING (id)
    UNION ALL
    SELECT id, value, segment FROM ({LATEST_CHANGES}) WHERE NOT is_delete)
SELECT record_id, r.id, r.value, arrived_at, {_DIM_COLUMNS}, 1 AS run_no
FROM stream_records r LEFT JOIN entities e ON r.id = e.id WHERE arrived_at < {CUTOVER}
UNION ALL
SELECT record_id, r.id, r.value, arrived_at, {_DIM_COLUMNS}, 2
FROM stream_records r LEFT JOIN changed e ON r.id = e.id WHERE arrived_at >= {CUTOVER}"""

RECORDS_IN_HOURLY_BATCHES = f"""
SELECT record_id, r.id, r.value, r.ts, e.id AS dim_id, e.value AS dim_value,
       dense_rank() OVER (ORDER BY {period_start_sql("arrived_at", 3600)}) - 1 AS batch_no
FROM stream_records r LEFT JOIN entities e ON r.id = e.id"""

DEDUPLICATED_RECORDS_WITH_ENTITIES = f"""
WITH firsts AS (
    SELECT * FROM stream_records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at) = 1)
SELECT record_id, r.id, r.value, r.ts, arrived_at, {_DIM_COLUMNS}
FROM firsts r LEFT JOIN entities e ON r.id = e.id"""

UNMATCHED_RECORDS_AFTER_BUFFERING = """
WITH creations AS (
    SELECT * FROM entity_changes WHERE NOT is_delete
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY committed_at, change_id) = 1),
waiting AS (
    SELECT *, arrived_at + INTERVAL 1800 SECOND AS deadline
    FROM stream_records ANTI JOIN entities USING (id) WHERE id IS NOT NULL)
SELECT record_id, w.id, arrived_at, c.id IS NOT NULL AS resolved, change_id,
       c.value AS dim_value, c.segment AS dim_segment,
       if(resolved, greatest(arrived_at, committed_at), deadline) AS released_at
FROM waiting w LEFT JOIN creations c ON w.id = c.id AND committed_at <= deadline"""

LATEST_RECORDS_WITH_CURRENT_ENTITY = f"""
WITH newest AS (
    SELECT * FROM stream_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY ts DESC NULLS LAST, record_id DESC, arrived_at DESC) = 1),
states AS (
    SELECT id, NOT is_delete AS found, value, segment, change_id FROM ({LATEST_CHANGES})
    UNION ALL
    SELECT id, true, value, segment, NULL FROM entities ANTI JOIN entity_changes USING (id)
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY ts DESC NULLS LAST, value DESC NULLS LAST, segment DESC NULLS LAST) = 1)
SELECT id, record_id, r.value, ts, coalesce(found, false) AS matched,
       if(found, s.value, NULL) AS dim_value, if(found, segment, NULL) AS dim_segment, change_id
FROM newest r LEFT JOIN states s USING (id)"""
