"""DuckDB reference SQL for the exact (non-approximate) profile queries."""

from tagloom.plans.catalogue_sql import (
    ITEM_TAGS,
    MERGED_ITEM_TAGS,
    RATINGS,
    WEIGHTS,
    weights_sql,
)

_TOP_TAGS = f"""
SELECT user_id, first(tag ORDER BY weight DESC, tag) AS tag FROM ({WEIGHTS}) GROUP BY user_id"""

RATED_ITEM_TAGS = f"""
SELECT user_id, item_id, tag, sum(rating * freq) AS contribution
FROM ({RATINGS}) JOIN ({ITEM_TAGS}) USING (item_id) GROUP BY ALL"""

USER_TAG_WEIGHTS = f"SELECT user_id, tag, weight FROM ({WEIGHTS})"

MERGED_USER_TAG_WEIGHTS = f"""
SELECT user_id, tag, weight FROM ({weights_sql(RATINGS, MERGED_ITEM_TAGS)})"""

MERGE_EFFECT_ON_PROFILES = f"""
WITH unmerged AS (
    SELECT user_id, count(*) AS n_tags_before, first(tag ORDER BY weight DESC, tag) AS top_before,
           sum(weight) AS total_weight
    FROM ({USER_TAG_WEIGHTS}) GROUP BY ALL
),
canonical AS (
    SELECT user_id, count(*) AS n_tags_after, first(tag ORDER BY weight DESC, tag) AS top_after
    FROM ({MERGED_USER_TAG_WEIGHTS}) GROUP BY ALL
)
SELECT user_id, n_tags_before, n_tags_after, top_before, top_after, total_weight
FROM unmerged JOIN canonical USING (user_id)"""

USER_PROFILES = f"""
SELECT user_id, count(*) AS n_tags,
       list(struct_pack(tag, weight) ORDER BY weight, tag) AS profile
FROM ({WEIGHTS}) GROUP BY ALL"""

USER_PROFILE_PAGES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY weight, tag) AS pos,
           count(*) OVER (PARTITION BY user_id) AS n_tags
    FROM ({WEIGHTS})
)
SELECT user_id, (pos + 255) // 256 AS page, (n_tags + 255) // 256 AS n_pages, n_tags,
       list(struct_pack(tag, weight) ORDER BY pos) AS profile
FROM numbered GROUP BY ALL"""

USER_PROFILE_LOOKUP = f"""
SELECT row_number() OVER (ORDER BY weight, tag) AS pos, tag, weight
FROM ({WEIGHTS}) WHERE user_id = 593"""

TAG_CLOUD_WEIGHTS = f"""
SELECT user_id, row_number() OVER by_weight::INT AS pos, tag, weight,
       if(max(weight) OVER by_weight > 0, weight / max(weight) OVER by_weight, NULL) AS rel_weight
FROM ({WEIGHTS})
WINDOW by_weight AS (PARTITION BY user_id ORDER BY weight DESC, tag)
QUALIFY pos <= 200"""

NORMALIZED_USER_PROFILES = f"""
SELECT user_id, tag, exposure, weight / exposure AS mean_rating,
       weight / nullif(sum(weight) OVER (PARTITION BY user_id), 0) AS share
FROM ({WEIGHTS})"""

PROFILE_EXPLANATIONS = f"""
SELECT user_id, item_id, tag, freq, count(*) AS n_ratings, sum(rating * freq) AS contribution
FROM ({RATINGS})
JOIN ({ITEM_TAGS}) USING (item_id)
JOIN ({_TOP_TAGS}) USING (user_id, tag)
GROUP BY ALL"""

DISTINCTIVE_USER_TAGS = f"""
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n_users FROM ({WEIGHTS})),
scored AS (
    SELECT *, weight * ln((SELECT count(DISTINCT user_id) FROM counted) / n_users) AS score
    FROM counted
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, tag)::INT AS pos,
       tag, n_users, score
FROM scored QUALIFY pos <= 10"""

TOP_TAG_RECOMMENDATIONS = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY freq DESC, item_id)::INT AS pos,
       item_id, tag, freq
FROM ({_TOP_TAGS})
JOIN ({ITEM_TAGS}) USING (tag)
ANTI JOIN ({RATINGS}) USING (user_id, item_id)
QUALIFY pos <= 10"""

TAG_AUDIENCES = f"""
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY weight DESC, user_id)::INT AS pos,
       user_id, weight, count(*) OVER (PARTITION BY tag) AS n_users
FROM ({WEIGHTS}) QUALIFY pos <= 20"""

TAG_RATING_SUMMARY = f"""
SELECT tag, count(DISTINCT item_id) AS n_items, count(*) AS n_ratings,
       avg(rating) AS mean_rating, median(rating) AS median_rating
FROM ({RATINGS}) JOIN ({ITEM_TAGS}) USING (item_id) GROUP BY ALL"""
