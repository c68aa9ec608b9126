"""DuckDB reference queries that compute the expected results of the table plans."""

from millrace.plans.dataset_sql import CUTOVER, LATEST_CHANGES

FLATTENED_ENTITIES = """
SELECT id, value, ts, segment, display_name, parent_id, credit, opened_on, tags,
       address IS NOT NULL AS has_address, address.city AS city, address.postcode AS postcode,
       serial_code, profile
FROM entities"""

RECORDS_WITH_EVENT_DATE = (
    "SELECT *, timezone('UTC', ts)::DATE AS event_date FROM stream_records"
)

# Expected rows of a bulk write or export, excluding the bucket and document text columns.
KEYED_SOURCE_ROWS = """
SELECT row_id, id, value, ts, status, amount, tags, address.city AS city, memo
FROM source_rows WHERE id IS NOT NULL"""

CURRENT_ENTITIES = f"""
SELECT id, value, ts, segment, change_id FROM ({LATEST_CHANGES}) WHERE NOT is_delete
UNION ALL
SELECT id, value, ts, segment, NULL FROM entities ANTI JOIN entity_changes USING (id)"""

ENTITY_VERSIONS = """
WITH versions AS (
    SELECT id, change_id, value, segment, committed_at AS valid_from,
           lead(committed_at) OVER (PARTITION BY id ORDER BY committed_at, change_id) AS valid_to
    FROM entity_changes QUALIFY NOT is_delete AND valid_to IS DISTINCT FROM valid_from
    UNION ALL
    SELECT id, NULL, value, segment, NULL,
           (SELECT min(committed_at) FROM entity_changes c WHERE c.id = e.id)
    FROM entities e)
SELECT *, valid_to IS NULL AS is_current FROM versions"""

ENTITIES_CHANGED_SINCE_CUTOVER = f"""
WITH history AS (
    SELECT *, struct_pack(value, segment) AS pair,
           coalesce(valid_from <= {CUTOVER}, true) AND coalesce(valid_to > {CUTOVER}, true) AS held
    FROM ({ENTITY_VERSIONS}) WHERE id IS NOT NULL),
compared AS (
    SELECT id, count(*) FILTER (held) AS old_rows,
           list_sort(list(DISTINCT pair) FILTER (held)) AS old_pairs,
           list_sort(list(DISTINCT pair) FILTER (is_current)) AS new_pairs
    FROM history GROUP BY id)
SELECT id,
       CASE WHEN old_pairs IS NULL THEN 'added' WHEN new_pairs IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       old_rows, new_pairs[1].value AS new_value, new_pairs[1].segment AS new_segment
FROM compared WHERE old_pairs IS DISTINCT FROM new_pairs"""
