"""DuckDB reference SQL for the vocabulary queries."""

from tagloom.plans.catalogue_sql import IS_STOP_TERM, OCCURRENCES, TOKENS, terms_sql

TOKENIZE_TAGS = f"""
SELECT item_id, lower(tag) AS tag, {TOKENS} AS tokens
FROM tag_events WHERE item_id IS NOT NULL AND tag IS NOT NULL"""

TAG_OCCURRENCES = f"SELECT item_id, tag FROM ({OCCURRENCES})"

STOP_TERM_HITS = f"""
SELECT tag AS term, count(*) AS n_dropped, count(*) FILTER (is_whole) AS n_whole,
       count(DISTINCT item_id) AS n_items
FROM ({terms_sql("FROM tag_events")}) WHERE {IS_STOP_TERM} GROUP BY ALL"""

CORPUS_STATS = f"""
SELECT count(DISTINCT item_id) AS n_items, count(*) AS n_occurrences,
       count(DISTINCT tag) AS n_tags, count(DISTINCT (tag, item_id)) AS n_postings
FROM ({OCCURRENCES})"""

TAG_VOCABULARY = f"""
SELECT tag, count(*) AS n_occurrences, count(DISTINCT item_id) AS n_items,
       count(DISTINCT user_id) AS n_taggers, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({OCCURRENCES}) GROUP BY ALL"""

SHORT_VOCABULARY = f"SELECT DISTINCT tag FROM ({OCCURRENCES}) WHERE length(tag) <= 10"

TAG_POSTINGS = f"SELECT DISTINCT tag, item_id FROM ({OCCURRENCES})"

TAG_INVERTED_INDEX = f"""
SELECT tag, count(*) AS n_items, list(item_id ORDER BY item_id) AS item_ids
FROM ({TAG_POSTINGS}) GROUP BY ALL"""

TAG_INDEX_PAGES = f"""
SELECT tag, page, count(*) AS n_items, list(item_id ORDER BY item_id) AS item_ids
FROM (
    SELECT *, (row_number() OVER (PARTITION BY tag ORDER BY item_id) - 1) // 256 + 1 AS page
    FROM ({TAG_POSTINGS})
) GROUP BY ALL"""

TAG_DICTIONARY = f"""
SELECT tag, row_number() OVER (ORDER BY tag) - 1 AS tag_id
FROM (SELECT DISTINCT tag FROM ({OCCURRENCES}))"""

ITEM_TAGS_BY_SYNONYMS = f"""
WITH preferred AS (
    SELECT tag, first(preferred_tag ORDER BY length(preferred_tag), preferred_tag) AS replacement
    FROM tag_synonyms WHERE tag <> preferred_tag GROUP BY ALL
)
SELECT item_id, coalesce(replacement, tag) AS tag, count(*) AS freq,
       count(replacement) AS n_replaced
FROM ({OCCURRENCES}) LEFT JOIN preferred USING (tag) GROUP BY 1, 2"""
