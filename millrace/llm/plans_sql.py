"""DuckDB SQL equivalents of the corpus reports, limited to the results SQL can express."""

_WORD = r"[^\x20\x09-\x0D]+"

_WORDS_SQL = f"""
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{_WORD}') AS words
    FROM documents"""


def _windows(size: int) -> str:
    """Build SQL for each word, its position and the n-gram starting there (NULL if incomplete)."""
    return f"""
    SELECT *, if(count(*) OVER ahead = {size}, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING)"""


def _build_coverage_sql(size: int) -> str:
    return f"""
    SELECT *, bool_or(is_marked) OVER (
        PARTITION BY doc_id ORDER BY place ROWS {size - 1} PRECEDING) AS is_covered
    FROM marked"""


# Covers every report column except the fitted model's prediction.
QUALITY_METRICS_SQL = f"""
WITH texts AS ({_WORDS_SQL}),
marked AS (
    SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS is_marked
    FROM ({_windows(5)})),
repeats AS (SELECT doc_id, count(*) FILTER (is_covered) AS n FROM ({_build_coverage_sql(5)}) GROUP BY doc_id),
lined AS (
    SELECT *, [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '{_WORD}')] AS lines
    FROM texts)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum([length(w) FOR w IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)"""

SUBSTRING_DEDUP_SQL = f"""
WITH texts AS ({_WORDS_SQL}),
marked AS (
    SELECT *, phrase IS NOT NULL
              AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS is_marked
    FROM ({_windows(20)})),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM ({_build_coverage_sql(20)}) WHERE NOT is_covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)"""

EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""
