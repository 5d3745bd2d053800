"""DuckDB reference SQL for the incremental queries, fully recomputing the old and new states."""

from tagloom.plans.catalogue_sql import (
    BEFORE_CUTOFF,
    ITEM_TAGS,
    OCCURRENCES,
    RATINGS,
    WEIGHTS,
    edges_sql,
    item_tags_sql,
    merge_tags_sql,
    merged_item_tags_sql,
    weights_sql,
)

_OLD_ITEM_TAGS = item_tags_sql(f"FROM tag_events WHERE {BEFORE_CUTOFF}")

INCREMENTAL_SIMILARITY_REFRESH = f"""
SELECT src, dst, a.sim AS old_sim, b.sim AS new_sim,
       CASE WHEN a.sim IS NULL THEN 'added' WHEN b.sim IS NULL THEN 'dropped' ELSE 'kept' END
           AS status
FROM ({edges_sql(_OLD_ITEM_TAGS)}) a FULL JOIN ({edges_sql(ITEM_TAGS)}) b USING (src, dst)"""

INCREMENTAL_PROFILE_REFRESH = f"""
SELECT user_id, tag, a.weight AS old_weight, b.weight
FROM ({weights_sql(f"{RATINGS} AND {BEFORE_CUTOFF}", _OLD_ITEM_TAGS)}) a
RIGHT JOIN ({WEIGHTS}) b USING (user_id, tag)"""

TAG_DICTIONARY_APPEND = f"""
SELECT tag, row_number() OVER (ORDER BY first_load, tag) - 1 AS tag_id, first_load
FROM (
    SELECT tag, date_trunc('quarter', min(load_date))::DATE AS first_load
    FROM ({OCCURRENCES}) GROUP BY ALL
)"""

MAPPING_RELEASE_UPSERT = f"""
SELECT tag,
       CASE WHEN a.canonical_tag IS NULL THEN 'insert' WHEN b.canonical_tag IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       a.canonical_tag AS old_canonical, b.canonical_tag AS new_canonical
FROM ({merge_tags_sql(edges_sql(_OLD_ITEM_TAGS))}) a
FULL JOIN ({merge_tags_sql(edges_sql(ITEM_TAGS))}) b USING (tag)
WHERE a.canonical_tag IS DISTINCT FROM b.canonical_tag"""

_NOT_ERASED = "(user_id IS NULL OR user_id NOT IN (208, 593))"
_REMAINING_ITEM_TAGS = merged_item_tags_sql(
    item_tags_sql(f"FROM tag_events WHERE {_NOT_ERASED}")
)

USER_ERASURE_JOB = f"""
SELECT user_id, tag, a.weight AS old_weight, b.weight AS new_weight
FROM ({weights_sql(f"{RATINGS} AND {_NOT_ERASED}", merged_item_tags_sql(ITEM_TAGS))}) a
FULL JOIN ({weights_sql(f"{RATINGS} AND {_NOT_ERASED}", _REMAINING_ITEM_TAGS)}) b USING (user_id, tag)
WHERE coalesce(abs(a.weight - b.weight) > 0.000001, true)"""
