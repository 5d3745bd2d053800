"""DuckDB reference SQL for results derived deterministically from a factor model's output."""

from tagloom.plans.catalogue_sql import (
    BEFORE_CUTOFF,
    RATINGS,
    item_tags_sql,
    weights_sql,
)

_PAST_RATINGS = f"{RATINGS} AND {BEFORE_CUTOFF}"
_PAST_ITEM_TAGS = item_tags_sql(f"FROM tag_events WHERE {BEFORE_CUTOFF}")

PAST_POPULAR_LISTS = f"""
SELECT user_id, item_id
FROM (SELECT DISTINCT user_id {_PAST_RATINGS})
CROSS JOIN (SELECT item_id, count(DISTINCT user_id) AS n_raters {_PAST_RATINGS} GROUP BY ALL)
ANTI JOIN ({_PAST_RATINGS}) USING (user_id, item_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n_raters DESC, item_id) <= 10"""

PAST_TAG_LISTS = f"""
WITH strongest AS (
    SELECT user_id, first(tag ORDER BY weight DESC, tag) AS tag
    FROM ({weights_sql(_PAST_RATINGS, _PAST_ITEM_TAGS)}) GROUP BY user_id
)
SELECT user_id, item_id
FROM strongest JOIN ({_PAST_ITEM_TAGS}) USING (tag) ANTI JOIN ({_PAST_RATINGS}) USING (user_id, item_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY freq DESC, item_id) <= 10"""

LATER_LIKES = f"""
SELECT user_id, item_id {RATINGS} AND rating >= 4 AND user_id IN (SELECT user_id {_PAST_RATINGS})
EXCEPT SELECT user_id, item_id {_PAST_RATINGS}"""


def backtest_hits_sql(als_recommendations: str) -> str:
    """Return SQL for per-user backtest hit counts, given the ALS model's recommendations."""
    return f"""
    SELECT user_id, count(*) AS n_liked, count(popular.item_id) AS popular_hits,
           count(by_tag.item_id) AS tag_hits, count(fitted.item_id) AS als_hits
    FROM ({LATER_LIKES})
    LEFT JOIN ({PAST_POPULAR_LISTS}) popular USING (user_id, item_id)
    LEFT JOIN ({PAST_TAG_LISTS}) by_tag USING (user_id, item_id)
    LEFT JOIN ({als_recommendations}) fitted USING (user_id, item_id)
    GROUP BY ALL"""
