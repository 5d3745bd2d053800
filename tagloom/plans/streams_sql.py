"""Batch DuckDB reference SQL for the streaming jobs' results after all input is processed."""

from tagloom.plans.catalogue_sql import RATINGS, WEIGHTS, occurrences_sql
from tagloom.plans.files_sql import INGEST_TAG_FILES

_ON_TIME = "load_date - DATE '1970-01-01' - floor(ts / 86400) BETWEEN 0 AND 7"
_DISTINCT_EVENTS = (
    f"SELECT DISTINCT user_id, item_id, tag, ts FROM tag_events WHERE {_ON_TIME}"
)

STREAM_ITEM_TAG_COUNTS = f"""
SELECT item_id, tag, count(*) AS freq, max(ts) AS last_ts
FROM ({occurrences_sql(INGEST_TAG_FILES)}) GROUP BY ALL"""

STREAM_WEEKLY_TAG_COUNTS = f"""
SELECT date_trunc('week', DATE '1970-01-01' + floor(ts / 86400)::INT)::DATE AS week_start, tag,
       count(*) AS n_occurrences, count(DISTINCT item_id) AS n_items
FROM ({occurrences_sql(_DISTINCT_EVENTS)}) GROUP BY ALL"""

STREAM_USER_TAG_WEIGHTS = f"SELECT user_id, tag, weight, n_ratings FROM ({WEIGHTS})"

STREAM_CURRENT_RATINGS = f"""
SELECT user_id, item_id, rating, ts, load_date {RATINGS}
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, load_date DESC, rating DESC
) = 1"""

STREAM_TAG_RATING_MATCHES = f"""
SELECT user_id, item_id, tag, t.ts AS tag_ts, rating, r.ts AS rating_ts
FROM (FROM tag_events WHERE tag IS NOT NULL AND {_ON_TIME}) t
JOIN ({RATINGS} AND {_ON_TIME}) r USING (user_id, item_id)
WHERE abs(t.ts - r.ts) <= 3600"""
