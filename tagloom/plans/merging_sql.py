"""DuckDB reference SQL for the tag merging queries."""

from tagloom.plans.catalogue_sql import (
    ITEM_TAGS,
    MERGED_ITEM_TAGS,
    edges_sql,
    merge_tags_sql,
    scored_pairs_sql,
    strongest_edges_sql,
)
from tagloom.plans.similarity_sql import FUZZY_TAG_PAIRS, TAG_SIMILARITY_EDGES
from tagloom.plans.vocabulary_sql import TAG_DICTIONARY

_LINK_EDGES = """
SELECT src, dst, max(sim) AS sim
FROM (
    SELECT tag_a AS src, tag_b AS dst, sim FROM tag_links
    UNION ALL
    SELECT tag_b, tag_a, sim FROM tag_links
)
WHERE src <> dst AND (length(src), src) > (length(dst), dst) AND sim > 0 AND sim <= 1
GROUP BY ALL"""

TAG_MERGE_MAPPING = (
    f"SELECT tag, canonical_tag FROM ({merge_tags_sql(TAG_SIMILARITY_EDGES)})"
)

TAG_CLUSTERS = f"""
SELECT canonical_tag, count(*) AS n_members, list(tag ORDER BY tag) AS members
FROM ({TAG_MERGE_MAPPING}) GROUP BY ALL"""

DECODED_TAG_CLUSTERS = f"""
WITH dictionary AS ({TAG_DICTIONARY})
SELECT a.tag_id, m.tag, b.tag_id AS canonical_id, canonical_tag
FROM ({TAG_MERGE_MAPPING}) m
JOIN dictionary a ON a.tag = m.tag
JOIN dictionary b ON b.tag = canonical_tag"""

ITEM_TAG_FREQUENCIES = MERGED_ITEM_TAGS

SPELLING_AND_USAGE_MERGE = f"""
WITH united AS MATERIALIZED (
    SELECT src, dst, max(sim) AS sim, if(count(*) = 2, 'both', min(source)) AS evidence
    FROM (
        SELECT src, dst, sim, 'usage' AS source FROM ({TAG_SIMILARITY_EDGES})
        UNION ALL
        SELECT src, dst, sim, 'spelling' FROM ({FUZZY_TAG_PAIRS})
    ) GROUP BY ALL
)
SELECT tag, canonical_tag, evidence
FROM ({merge_tags_sql("FROM united")}) JOIN united ON src = tag AND dst = parent"""


def _sweep_row_sql(threshold: float) -> str:
    return f"""
    WITH kept AS MATERIALIZED ({edges_sql(ITEM_TAGS, threshold)}),
    clusters AS (
        SELECT count(*) AS size FROM ({merge_tags_sql("FROM kept", threshold)}) GROUP BY canonical_tag
    )
    SELECT {threshold}::DOUBLE AS threshold, (SELECT count(*) FROM kept) AS n_edges,
           coalesce(sum(size), 0)::BIGINT AS n_merged, count(*) AS n_clusters,
           coalesce(max(size), 0) AS max_members,
           (SELECT count(*) FROM ({TAG_DICTIONARY})) - n_merged AS n_tags_left
    FROM clusters"""


MERGE_THRESHOLD_SWEEP = " UNION ALL ".join(
    f"({_sweep_row_sql(threshold)})" for threshold in (0.5, 0.6, 0.7, 0.8, 0.9)
)

STRONGEST_TAG_LINK = strongest_edges_sql(_LINK_EDGES)

MERGE_LINKED_TAGS = f"SELECT * EXCLUDE (parent) FROM ({merge_tags_sql(_LINK_EDGES)})"

TAG_LINK_COMPONENTS = f"""
WITH RECURSIVE strong AS (SELECT src, dst FROM ({_LINK_EDGES}) WHERE sim > 0.6),
links AS (SELECT src, dst FROM strong UNION ALL SELECT dst, src FROM strong),
reached AS (
    SELECT src AS tag, src AS other FROM links
    UNION
    SELECT tag, dst FROM reached JOIN links ON src = other
)
SELECT tag, first(other ORDER BY length(other), other) AS family, count(*) AS family_size
FROM reached GROUP BY ALL"""

MERGE_SYNONYM_AUDIT = f"""
WITH listed(src, dst) AS (FROM tag_synonyms UNION SELECT preferred_tag, tag FROM tag_synonyms),
used AS (
    SELECT DISTINCT tag, coalesce(canonical_tag, tag) AS canonical
    FROM ({ITEM_TAGS}) LEFT JOIN ({TAG_MERGE_MAPPING}) USING (tag)
)
SELECT src, dst, a.canonical AS src_canonical, b.canonical AS dst_canonical,
       coalesce(scored.n_both, 0) AS n_both, sim,
       CASE WHEN a.canonical IS NULL OR b.canonical IS NULL THEN 'unused'
            WHEN a.canonical = b.canonical THEN 'merged'
            WHEN scored.n_both IS NULL THEN 'no_shared_item'
            WHEN round(sim, 12) > 0.6 THEN 'split'
            ELSE 'weak' END AS outcome
FROM listed
LEFT JOIN ({scored_pairs_sql(ITEM_TAGS)}) scored USING (src, dst)
LEFT JOIN used a ON a.tag = src
LEFT JOIN used b ON b.tag = dst
WHERE src <> dst AND (length(src), src) > (length(dst), dst)"""
