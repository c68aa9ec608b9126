"""Expected results of the ingestion plans, as DuckDB SQL over the same input tables."""

from millrace.plans.dataset_sql import CUTOVER

_LOCAL_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"

_LINES = r"""
WITH lines AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS doc
    FROM landing_lines WHERE trim(raw_line, E' \t') <> '')"""

_FIELDS = rf"""{_LINES},
objects AS (SELECT * FROM lines WHERE json_type(doc) = 'OBJECT'),
fields AS (
    SELECT file_id, line_no, arrived_at, member.key AS field, member.value AS content,
           member.type IN ('BIGINT', 'UBIGINT')
               AND try_cast(member.value::VARCHAR AS BIGINT) IS NOT NULL AS is_bigint,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string'
                ELSE lower(member.type) END AS json_type
    FROM objects, json_each(doc) AS member
    QUALIFY row_number() OVER (PARTITION BY file_id, line_no, field ORDER BY member.id DESC) = 1)"""


def _extract_integer_sql(field: str, sql_type: str) -> str:
    is_integer = f"json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {is_integer} THEN try_cast(doc ->> '$.{field}' AS {sql_type}) END"
    )


def _extract_double_sql(field: str) -> str:
    is_number = f"json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN try_cast(doc ->> '$.{field}' AS DOUBLE) END"


_RECORDS = rf"""{_LINES},
typed AS (
    SELECT *, {_extract_integer_sql("record_id", "BIGINT")} AS record_id, doc ->> '$.id' AS id,
           {_extract_integer_sql("value", "INTEGER")} AS value, doc ->> '$.kind' AS kind,
           doc ->> '$.ts' AS ts_text,
           try_cast(CASE
               WHEN regexp_full_match(ts_text, '{_LOCAL_TIME}') THEN ts_text || 'Z'
               WHEN regexp_full_match(ts_text, '{_LOCAL_TIME}(Z|[+-]\d\d:\d\d)') THEN ts_text
               END AS TIMESTAMPTZ) AS ts
    FROM lines),
judged AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN record_id IS NULL AND (doc ->> '$.record_id') IS NOT NULL THEN 'bad_record_id'
        WHEN value IS NULL AND (doc ->> '$.value') IS NOT NULL THEN 'bad_value'
        WHEN ts IS NULL AND ts_text IS NOT NULL THEN 'bad_ts' END AS reason
    FROM typed),
records AS (SELECT * FROM judged WHERE reason IS NULL),
enriched AS (
    SELECT r.*, e.id AS dim_id, e.value AS dim_value, e.ts AS dim_ts, e.segment AS dim_segment,
           e.credit AS dim_credit, e.tags AS dim_tags
    FROM records r LEFT JOIN entities e ON r.id = e.id)"""

ENRICHED_LINES_WITH_LATER_FIELDS = f"""{_RECORDS}
SELECT record_id, id, value, ts, kind, doc ->> '$.channel' AS channel, {_extract_double_sql("score")} AS score,
       dim_id, dim_value, dim_ts, dim_segment
FROM enriched"""

ENRICHED_LINES = f"""{_RECORDS}
SELECT record_id, id, value, ts, kind, dim_id, dim_value, dim_ts, dim_segment FROM enriched"""

ENRICHED_LINES_PER_FORMAT = f"""{_RECORDS}
SELECT unnest(['orc', 'json']) AS table_format, record_id, id, value, ts,
       dim_id, dim_value, dim_segment, dim_credit, dim_tags
FROM enriched"""

LATEST_ENRICHED_LINE_PER_ID = f"""{_RECORDS}
SELECT id, record_id, value, ts, dim_value, dim_ts FROM enriched WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY ts DESC NULLS LAST, record_id DESC NULLS LAST, value DESC NULLS LAST,
             dim_ts DESC NULLS LAST, dim_value DESC NULLS LAST) = 1"""

TYPED_LINES = f"""{_RECORDS}
SELECT file_id, record_id, id, value, ts, kind, doc ->> '$.note' AS note,
       {_extract_double_sql("geo.lat")} AS lat, {_extract_double_sql("geo.lon")} AS lon,
       CASE WHEN json_type(doc, '$.flags') = 'ARRAY' THEN doc ->> '$.flags[*]' END AS flags
FROM records"""

BAD_LINES = f"""{_RECORDS}
SELECT file_id, raw_line, reason FROM judged WHERE reason IS NOT NULL"""

LINES_WITH_LATER_FIELDS = f"""{_RECORDS}
SELECT file_id, line_no, record_id, id, value, ts, kind, doc ->> '$.channel' AS channel,
       {_extract_double_sql("score")} AS score
FROM records"""

OBJECTS_WITH_A_BAD_VALUE = f"""{_RECORDS}
SELECT file_id, line_no, reason AS rejected_as, record_id, id, value, ts, kind
FROM judged WHERE starts_with(reason, 'bad_')"""

INFERRED_FIELD_TYPES = f"""{_FIELDS}
SELECT field,
       CASE WHEN bool_and(is_bigint) FILTER (json_type <> 'null') THEN 'bigint'
            WHEN bool_and(json_type = 'number') FILTER (json_type <> 'null') THEN 'double'
            WHEN bool_and(json_type = 'boolean') FILTER (json_type <> 'null') THEN 'boolean'
            WHEN bool_and(json_type = 'object') FILTER (json_type <> 'null') THEN 'struct'
            WHEN bool_and(json_type = 'array') FILTER (json_type <> 'null') THEN 'array'
            ELSE 'string' END AS field_type,
       min(arrived_at) AS first_seen,
       CASE WHEN min(arrived_at) < {CUTOVER} THEN 1 ELSE 2 END AS run_no
FROM fields GROUP BY field"""

UNKNOWN_FIELDS = f"""{_FIELDS}
SELECT file_id, line_no, field, json_type,
       CASE WHEN json_type IN ('string', 'boolean') THEN content ->> '$' END AS text_value,
       CASE WHEN json_type = 'number' THEN try_cast(content AS DOUBLE) END AS number_value,
       content::VARCHAR AS raw_json
FROM fields WHERE field NOT IN ('record_id', 'id', 'value', 'ts', 'kind')"""

FIELD_TYPES_PER_PRODUCER = f"""{_FIELDS},
totals AS (
    SELECT producer, count(*) AS total
    FROM objects LEFT JOIN landing_files USING (file_id) GROUP BY producer),
counts AS (
    SELECT producer, field, json_type, count(*) AS line_count,
           min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
    FROM fields LEFT JOIN landing_files USING (file_id) WHERE json_type <> 'null' GROUP BY ALL)
SELECT c.*, line_count / total AS line_share,
       count(*) OVER (PARTITION BY c.producer, field) > 1 AS conflicting
FROM counts c JOIN totals t ON c.producer IS NOT DISTINCT FROM t.producer"""

FILE_AUDIT_RESULTS = r"""
WITH lines AS (
    SELECT *, trim(raw_line, E' \t') = '' AS blank,
           min(file_id) OVER (PARTITION BY raw_line) AS first_file
    FROM landing_lines),
files AS (
    SELECT file_id, size_bytes, count(raw_line) AS line_count,
           count(*) FILTER (blank) AS blank_lines,
           coalesce(sum(strlen(raw_line) + 1), 0)::BIGINT AS bytes_read,
           count(*) FILTER (NOT blank AND first_file < file_id) AS resent_lines
    FROM landing_files FULL JOIN lines USING (file_id) GROUP BY ALL)
SELECT *, CASE WHEN size_bytes IS NULL THEN 'unlisted' WHEN bytes_read <> size_bytes THEN 'mismatch'
               WHEN line_count = 0 THEN 'empty' ELSE 'complete' END AS verdict
FROM files"""
