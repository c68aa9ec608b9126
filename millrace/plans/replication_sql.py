"""DuckDB reference queries that compute the expected results of the replication plans."""

from millrace.plans.dataset_sql import CONTENT, CUTOVER, period_start_sql

_COLLECTION = """
WITH winners AS (
    SELECT * FROM source_rows WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY committed_at DESC, row_id DESC) = 1),
collection AS (
    SELECT * FROM winners
    UNION ALL BY NAME
    SELECT * FROM replica_docs ANTI JOIN winners USING (id))"""

REPLICATED_DOCUMENTS = f"""{_COLLECTION}
SELECT id, value, ts, status, amount, tags, address.city AS city, memo,
       row_id IS NOT NULL AS restamped
FROM collection"""

DOCUMENTS_BY_WRITING_RUN = f"""{_COLLECTION}
SELECT id, value, ts, status, amount, row_id,
       CASE WHEN row_id IS NULL THEN 0 WHEN committed_at < {CUTOVER} THEN 1 ELSE 2 END AS run_no
FROM collection"""

DOCUMENTS_WITH_UPSERT_OUTCOME = f"""{_COLLECTION}
SELECT id, value, ts, status, amount, tags, address, memo,
       CASE WHEN row_id IS NULL THEN 'kept' WHEN stored IS NULL THEN 'inserted'
            WHEN stored IS DISTINCT FROM {CONTENT} THEN 'updated' ELSE 'unchanged' END AS outcome
FROM collection LEFT JOIN (SELECT id, {CONTENT} AS stored FROM replica_docs) USING (id)"""

LATEST_DOCUMENTS = """
SELECT id, value, ts, status, amount, row_id
FROM (FROM source_rows UNION ALL BY NAME FROM replica_docs) WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY ts DESC NULLS LAST, committed_at DESC NULLS LAST, row_id DESC) = 1"""

UNDELETED_DOCUMENTS = f"""{_COLLECTION}
SELECT id, value, ts, status, amount, row_id FROM collection
WHERE row_id IS NULL OR lower(status) IS DISTINCT FROM 'deleted'"""

ROWS_THAT_CHANGE_A_DOCUMENT = f"""
WITH versions AS (
    SELECT *, {CONTENT} AS content,
           lag({CONTENT}) OVER (PARTITION BY id ORDER BY committed_at NULLS FIRST, row_id)
               AS earlier
    FROM (FROM source_rows UNION ALL BY NAME FROM replica_docs) WHERE id IS NOT NULL)
SELECT row_id, id, if(earlier IS NULL, 'insert', 'update') AS change_type,
       earlier.value AS old_value, value AS new_value,
       earlier.status AS old_status, status AS new_status
FROM versions WHERE row_id IS NOT NULL AND content IS DISTINCT FROM earlier"""

DOCUMENTS_BY_PHASE = f"""{_COLLECTION}
SELECT id, value, ts, status, amount, row_id,
       if(committed_at < {CUTOVER}, 'snapshot', 'tail') AS phase
FROM winners"""

ARCHIVE_AND_COLLECTION = f"""{_COLLECTION}
SELECT 'archive' AS sink, row_id, id, value, ts, status, amount FROM source_rows
UNION ALL
SELECT 'collection', row_id, id, value, ts, status, amount FROM winners"""

ID_VALIDATION_RESULTS = r"""
SELECT row_id, id,
       CASE WHEN id IS NULL THEN 'null_id' WHEN trim(id, E' \t') = '' THEN 'blank_id'
            WHEN length(id) > 255 THEN 'too_long'
            WHEN regexp_matches(id, '[/\\?#]') THEN 'bad_character' ELSE 'accepted' END AS verdict
FROM source_rows"""

_UNEQUAL_COLUMNS = ", ".join(
    f"CASE WHEN w.{name} IS DISTINCT FROM d.{name} THEN '{name}' END"
    for name in ("value", "ts", "status", "amount", "tags", "address", "memo")
)

MISMATCHED_DOCUMENTS = f"""{_COLLECTION},
compared AS (
    SELECT coalesce(w.id, d.id) AS id, row_id, concat_ws(',', {_UNEQUAL_COLUMNS}) AS unequal,
           CASE WHEN d.id IS NULL THEN 'missing' WHEN w.id IS NULL THEN 'extra'
                ELSE 'different' END AS problem
    FROM winners w FULL JOIN replica_docs d ON w.id = d.id)
SELECT id, problem, row_id, CASE WHEN problem = 'different' THEN unequal END AS differing
FROM compared WHERE problem <> 'different' OR unequal <> ''"""

REPAIRED_DOCUMENTS = f"""{_COLLECTION}
SELECT id, value, ts, status, amount, tags, address.city AS city, memo,
       CASE WHEN stored IS NULL THEN 'missing'
            WHEN stored IS DISTINCT FROM {CONTENT} THEN 'different' END AS problem
FROM winners LEFT JOIN (SELECT id, {CONTENT} AS stored FROM replica_docs) USING (id)"""

PENDING_COMMITS_PER_ID = """
SELECT s.id, count(*) AS pending_rows, min(committed_at) AS oldest_pending,
       (epoch_us((SELECT max(committed_at) FROM source_rows)) - epoch_us(min(committed_at)))
           // 1000000 AS lag_seconds,
       count(d.id) > 0 AS has_document
FROM source_rows s LEFT JOIN replica_docs d ON s.id = d.id
WHERE s.id IS NOT NULL AND (processed_timestamp IS NULL OR processed_timestamp < committed_at)
GROUP BY s.id"""

TOP_IDS_BY_WRITES = f"""
WITH minutes AS (
    SELECT id, {period_start_sql("committed_at", 60)} AS peak_minute, count(*) AS peak_writes
    FROM source_rows WHERE id IS NOT NULL GROUP BY ALL),
peaks AS (
    SELECT *, (sum(peak_writes) OVER (PARTITION BY id))::BIGINT AS writes FROM minutes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY peak_writes DESC, peak_minute) = 1)
SELECT id, (row_number() OVER (ORDER BY peak_writes DESC, writes DESC, id))::INTEGER AS place,
       peak_writes, peak_minute, writes, writes / sum(writes) OVER () AS write_share
FROM peaks QUALIFY place <= 100"""

# All columns except the measured duration.
PROGRESS_PER_SIXTY_COMMITS = """
SELECT batch_no, count(*) AS input_rows, count(DISTINCT id) AS written_ids,
       max(committed_at) AS reached_at,
       (sum(count(*)) OVER (ORDER BY batch_no DESC) - count(*))::BIGINT AS pending_rows
FROM (SELECT *, (dense_rank() OVER (ORDER BY committed_at) - 1) // 60 AS batch_no FROM source_rows)
GROUP BY batch_no"""
