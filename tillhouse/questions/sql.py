"""Plain SQL equivalents of the question jobs, over the chat table and the source tables."""

from tillhouse.functions.keywords import DIMENSIONS, METRICS, OPERATIONS, PUNCTUATION
from tillhouse.plans.sql import (
    SALES_CTE,
    cast_money,
    rounded_divide,
    percentage,
    split_words,
)
from tillhouse.questions.answers import TEMPLATES

_WORDS = split_words("lower(coalesce(question, ''))", PUNCTUATION.replace("'", "''"))
_IS_KEYWORD = " OR ".join(
    [
        f"word IN {tuple(OPERATIONS)}",
        *(f"word LIKE '{stem}%'" for stem in METRICS + DIMENSIONS),
    ]
)

_ROUTED = f"""keyed AS (
    SELECT question_id, template,
           coalesce(array_to_string(
               list_sort(list_distinct([word FOR word IN {_WORDS} IF {_IS_KEYWORD}])), ' '), '')
               AS keywords
    FROM chat_questions
), entry AS (
    SELECT question_id AS catalog_id, template, keywords,
           nullif(min(question_id) OVER (PARTITION BY keywords), question_id) AS shadowed_by
    FROM keyed WHERE template IS NOT NULL
), routed AS (
    SELECT question_id, keyed.keywords, if(catalog_id IS NULL, 'fallback', 'catalog') AS route,
           catalog_id, entry.template
    FROM keyed LEFT JOIN entry ON entry.keywords = keyed.keywords AND shadowed_by IS NULL
    WHERE keyed.template IS NULL
)"""

ROUTED_QUESTIONS = f"WITH {_ROUTED} FROM routed"

CATALOG_TRAFFIC = f"""WITH {_ROUTED}
SELECT catalog_id, template, hits, {percentage("hits", "SELECT count(*) FROM routed")} AS share_pct,
       shadowed_by
FROM (
    SELECT *, (SELECT count(*) FROM routed WHERE catalog_id IS NOT DISTINCT FROM e.catalog_id) hits
    FROM (FROM entry UNION ALL SELECT NULL, NULL, NULL, NULL) e
)"""

_SUMMARIES = "\n    UNION ALL ".join(
    f"""SELECT '{template}' AS template, count(*) AS row_count, min(value) AS least,
           max(value) AS most, sum(value) AS whole
    FROM (SELECT {cast_money(f"sum({measure})")} AS value FROM sale GROUP BY {dimension})"""
    for template, (measure, dimension) in TEMPLATES.items()
)

ANSWERS = f"""{SALES_CTE}, {_ROUTED}, summary AS (
    {_SUMMARIES}
)
SELECT question_id, template, row_count,
       if(row_count = 0, 'No results found',
          'Values range: ' || least || ' to ' || most || ', avg: '
          || {rounded_divide("whole", "row_count")} || '. Total rows: ' || row_count) AS insight
FROM routed LEFT JOIN summary USING (template)"""

TURN_HISTORY = """
SELECT question_id, session_id, row_number() OVER session AS turn_no,
       lag(question_id) OVER session AS previous_id,
       lag(question) OVER session AS previous_question,
       lag(question_id, 2) OVER session AS earlier_id,
       lag(question, 2) OVER session AS earlier_question
FROM chat_questions WHERE template IS NULL
WINDOW session AS (
    PARTITION BY session_id, if(session_id IS NULL, question_id, 0) ORDER BY asked_at, question_id)
"""
