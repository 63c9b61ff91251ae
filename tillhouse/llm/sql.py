"""DuckDB SQL equivalents of selected corpus jobs, run against the ``documents`` table."""

_WORDS_CTE = r"""
texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n
    FROM texts
)"""


def _build_windows_cte(size: int) -> str:
    return f"""
windows AS (
    SELECT doc_id, place, word,
        CASE WHEN place + {size} <= n THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place
        ROWS BETWEEN 0 PRECEDING AND {size - 1} FOLLOWING)
)"""


def _build_coverage_cte(size: int, duplicate_condition: str) -> str:
    return f"""
judged AS (
    SELECT doc_id, place, word, passage IS NOT NULL AND {duplicate_condition} AS repeated FROM windows
), covered AS (
    SELECT doc_id, place, word,
        bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS {size - 1} PRECEDING) AS hit
    FROM judged
)"""


SUBSTRING_DEDUP_SQL = f"""
WITH {_WORDS_CTE}, {_build_windows_cte(50)}, {_build_coverage_cte(50, "min(doc_id) OVER (PARTITION BY passage) < doc_id")}
SELECT doc_id, count(word) AS n_words, count(word) FILTER (hit) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT hit), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

BASE_QUALITY_SIGNALS_SQL = rf"""
WITH {_WORDS_CTE}, {_build_windows_cte(3)}, {_build_coverage_cte(3, "count(*) OVER (PARTITION BY doc_id, passage) > 1")},
repeats AS (SELECT doc_id, count(*) AS n FROM covered WHERE hit GROUP BY doc_id),
lined AS (
    SELECT *,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""
