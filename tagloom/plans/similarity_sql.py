"""Brute-force DuckDB reference SQL for the exact similarity queries."""

from tagloom.plans.catalogue_sql import ITEM_TAGS, edges_sql, scored_pairs_sql
from tagloom.plans.vocabulary_sql import TAG_DICTIONARY

_SCORED_PAIRS = scored_pairs_sql(ITEM_TAGS)


def _fuzzy_pairs_sql(length_condition: str, distance_condition: str) -> str:
    """Build fuzzy-match SQL, mapping characters to ASCII since DuckDB's distance counts bytes."""
    return f"""
    WITH tags AS (SELECT DISTINCT tag FROM ({ITEM_TAGS})),
    compared AS (
        SELECT a.tag AS src, b.tag AS dst,
               if(strlen(src || dst) = length(src || dst), '',
                  array_to_string(list_distinct(regexp_extract_all(src || dst, '.')), ''))
                   AS letters
        FROM tags a JOIN tags b ON {length_condition}
        WHERE (length(a.tag), a.tag) > (length(b.tag), b.tag)
    ),
    measured AS (
        SELECT src, dst,
               levenshtein(translate(src, letters, codes), translate(dst, letters, codes))::INT
                   AS distance
        FROM compared, (SELECT string_agg(chr(code::INT), '') AS codes FROM range(1, 128) t(code))
    )
    SELECT *, 1 - distance / length(src) AS sim FROM measured WHERE {distance_condition}"""


FUZZY_TAG_PAIRS = _fuzzy_pairs_sql(
    "length(a.tag) <= 10 AND length(b.tag) <= 10", "5 * distance < 2 * length(src)"
)

LONG_TAG_TYPO_PAIRS = _fuzzy_pairs_sql(
    "length(a.tag) > 10 AND length(a.tag) - length(b.tag) BETWEEN 0 AND 2",
    "distance <= 2",
)

TAG_COOCCURRENCE = f"SELECT src, dst, n_src, n_dst, n_both FROM ({_SCORED_PAIRS})"

APPROX_FREQUENT_TAG_PAIRS = f"""
SELECT src, dst, n_both AS est_both FROM ({_SCORED_PAIRS})
WHERE 500 * n_both >= (SELECT count(DISTINCT item_id) FROM ({ITEM_TAGS}))"""

TAG_SIMILARITY_EDGES = edges_sql(ITEM_TAGS)

ENCODED_SIMILARITY_EDGES = f"""
WITH dictionary AS ({TAG_DICTIONARY})
SELECT a.tag_id AS src_id, b.tag_id AS dst_id, sim
FROM ({TAG_SIMILARITY_EDGES}) JOIN dictionary a ON a.tag = src JOIN dictionary b ON b.tag = dst"""

SHARED_ITEMS = f"""
WITH postings AS ({ITEM_TAGS})
SELECT src, dst, count(*) AS n_both, list(a.item_id ORDER BY a.item_id) AS item_ids
FROM ({TAG_SIMILARITY_EDGES})
JOIN postings a ON a.tag = src
JOIN postings b ON b.tag = dst AND b.item_id = a.item_id
GROUP BY ALL"""

RELATED_TAGS = f"""
WITH pairs AS (SELECT * FROM ({_SCORED_PAIRS}) WHERE sim IS NOT NULL),
partners AS (
    SELECT src AS tag, dst AS related_tag, sim, n_both FROM pairs
    UNION ALL
    SELECT dst, src, sim, n_both FROM pairs
)
SELECT tag,
       row_number() OVER (
           PARTITION BY tag ORDER BY round(sim, 12) DESC, n_both DESC, related_tag
       )::INT AS pos,
       related_tag, sim, n_both
FROM partners QUALIFY pos <= 10"""

ITEM_TAG_SUGGESTIONS = f"""
WITH postings AS ({ITEM_TAGS}),
pairs AS ({_SCORED_PAIRS}),
rules AS (
    SELECT src AS because_of, dst AS implied, n_both, n_both / n_src AS confidence FROM pairs
    UNION ALL
    SELECT dst, src, n_both, n_both / n_dst FROM pairs
)
SELECT item_id, implied AS tag, because_of, n_both, confidence
FROM postings p JOIN rules ON p.tag = because_of
WHERE n_both >= 2 AND confidence >= 0.5
  AND NOT EXISTS (FROM postings q WHERE q.item_id = p.item_id AND q.tag = implied)
QUALIFY row_number() OVER (
    PARTITION BY item_id, implied ORDER BY confidence DESC, n_both DESC, because_of
) = 1"""

SIMILAR_ITEMS_BY_TAGS = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM ({ITEM_TAGS})),
pairs AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_shared,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.tag = b.tag AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.size, b.size
)
SELECT item_id,
       row_number() OVER (
           PARTITION BY item_id ORDER BY jaccard DESC, n_shared DESC, other_item_id
       )::INT AS pos,
       other_item_id, n_shared, jaccard
FROM pairs WHERE jaccard >= 0.5 QUALIFY pos <= 10"""

SPELLING_CORRECTIONS = f"""
WITH postings AS ({ITEM_TAGS}),
pairs AS ({FUZZY_TAG_PAIRS}),
totals AS (SELECT tag, sum(freq)::BIGINT AS n, list(item_id) AS items FROM postings GROUP BY ALL),
directed AS (SELECT src, dst, distance FROM pairs UNION ALL SELECT dst, src, distance FROM pairs)
SELECT a.tag, b.tag AS suggestion, distance, a.n AS n_tag, b.n AS n_suggestion,
       len(list_intersect(a.items, b.items)) AS n_both
FROM directed JOIN totals a ON a.tag = src JOIN totals b ON b.tag = dst
WHERE b.n > a.n
QUALIFY row_number() OVER (PARTITION BY a.tag ORDER BY distance, b.n DESC, b.tag) = 1"""
