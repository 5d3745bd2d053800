"""DuckDB reference SQL for the train/test split and rating prediction queries."""

from tagloom.plans.catalogue_sql import (
    ITEM_TAGS,
    RATINGS,
    random_split_sql,
    weights_sql,
)

KEYED_RATING_SPLIT = f"""
SELECT user_id, item_id, rating, ts,
       (('0x' || md5(concat_ws(':', 42, user_id, item_id))[:8])::BIGINT % 100)::INT AS bucket,
       if(bucket < 80, 'train', 'test') AS split
{RATINGS}"""

RANDOM_RATING_SPLIT = random_split_sql(
    RATINGS, "user_id, item_id, rating, ts, load_date"
)

TRAIN = f"FROM ({KEYED_RATING_SPLIT}) WHERE split = 'train'"
TEST = f"FROM ({KEYED_RATING_SPLIT}) WHERE split = 'test'"

LATEST_RATING_HOLDOUT = f"""
SELECT user_id, pos, item_id, rating, ts, if(pos <= n - n // 5, 'train', 'test') AS split
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
           row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, item_id, rating) AS pos
    {RATINGS}
)"""

COLD_START_REPORT = f"""
WITH train AS ({TRAIN}),
seen AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS user_seen,
           item_id IN (SELECT item_id FROM train) AS item_seen
    {TEST}
),
statuses (status, user_seen, item_seen) AS (
    VALUES ('scored', true, true), ('new_user', false, true), ('new_item', true, false),
           ('new_both', false, false)
)
SELECT status, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items
FROM statuses LEFT JOIN seen USING (user_seen, item_seen) GROUP BY ALL"""

BASELINE_PREDICTION_ERRORS = f"""
SELECT user_id, item_id, rating, prediction, pow(prediction - rating, 2) AS sq_error
FROM ({TEST}) JOIN (SELECT item_id, avg(rating) AS prediction {TRAIN} GROUP BY ALL) USING (item_id)
"""


def _mean_model_error_sql(model_name: str, group_key: str) -> str:
    return f"""
    SELECT '{model_name}' AS model, count(*) AS n_scored,
           sqrt(avg(pow(prediction - rating, 2))) AS rmse, avg(abs(prediction - rating)) AS mae
    FROM (SELECT {group_key} AS grouped_by, rating {TEST})
    JOIN (SELECT {group_key} AS grouped_by, avg(rating) AS prediction {TRAIN} GROUP BY 1)
    USING (grouped_by)"""


BASELINE_RMSE = f"""
{_mean_model_error_sql("global_mean", "true")}
UNION ALL {_mean_model_error_sql("user_mean", "user_id")}
UNION ALL {_mean_model_error_sql("item_mean", "item_id")}"""


def _bias_iteration_sql(iteration: int) -> str:
    return f"""
    items_{iteration} AS MATERIALIZED (
        SELECT item_id, count(*) AS n, sum(rating - mean - bias) / (count(*) + 10) AS bias
        FROM centred JOIN users_{iteration - 1} USING (user_id) GROUP BY item_id
    ),
    users_{iteration} AS MATERIALIZED (
        SELECT user_id, count(*) AS n, sum(rating - mean - bias) / (count(*) + 10) AS bias
        FROM centred JOIN items_{iteration} USING (item_id) GROUP BY user_id
    )"""


RATING_BIAS_MODEL = f"""
WITH centred AS MATERIALIZED (SELECT *, avg(rating) OVER () AS mean {RATINGS}),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM centred),
{",".join(_bias_iteration_sql(iteration) for iteration in range(1, 11))}
SELECT side, id, n AS n_ratings, bias + (SELECT any_value(mean) FROM centred) AS adjusted_mean
FROM (
    SELECT 'user' AS side, user_id AS id, n, bias FROM users_10
    UNION ALL
    SELECT 'item', item_id, n, bias FROM items_10
)"""

TAG_BASED_RATING_PREDICTIONS = f"""
WITH matches AS (
    SELECT user_id, item_id, count(*) AS n_tags,
           sum(freq * weight) / sum(freq * exposure) AS prediction
    FROM (SELECT DISTINCT user_id, item_id {TEST})
    JOIN ({ITEM_TAGS}) USING (item_id)
    JOIN ({weights_sql(TRAIN, ITEM_TAGS)}) USING (user_id, tag)
    GROUP BY ALL
)
SELECT user_id, item_id, rating, coalesce(n_tags, 0) AS n_tags, prediction
FROM ({TEST}) LEFT JOIN matches USING (user_id, item_id)"""

ITEM_NEIGHBOUR_MODEL_JOB = f"""
WITH valued AS (SELECT user_id, item_id, avg(rating) AS value {TRAIN} GROUP BY ALL),
means AS (SELECT item_id, avg(value) AS mean FROM valued GROUP BY ALL),
deviations AS (SELECT user_id, item_id, value - mean AS d FROM valued JOIN means USING (item_id)),
lengths AS (
    SELECT item_id, sqrt(sum(d * d)) AS length FROM deviations GROUP BY ALL HAVING length >= 1e-6
),
products AS (
    SELECT a.item_id, b.item_id AS other_id, sum(a.d * b.d) AS product
    FROM deviations a JOIN deviations b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY ALL HAVING count(*) >= 3
),
neighbours AS (
    SELECT p.item_id, other_id, product / (a.length * b.length) AS sim
    FROM products p JOIN lengths a USING (item_id) JOIN lengths b ON b.item_id = other_id
    WHERE round(sim, 9) > 0
    QUALIFY row_number() OVER (PARTITION BY p.item_id ORDER BY round(sim, 9) DESC, other_id) <= 50
),
shifts AS (
    SELECT t.user_id, t.item_id, count(*) AS n, sum(sim * d) / sum(sim) AS shift
    FROM (SELECT DISTINCT user_id, item_id {TEST}) t
    JOIN neighbours USING (item_id)
    JOIN deviations own ON own.user_id = t.user_id AND own.item_id = other_id
    GROUP BY ALL
)
SELECT user_id, item_id, rating, coalesce(n, 0) AS n_neighbours,
       mean + coalesce(shift, 0) AS prediction
FROM ({TEST}) JOIN means USING (item_id) LEFT JOIN shifts USING (user_id, item_id)"""


def k_core_sql(min_items: int, min_users: int) -> str:
    """Return SQL for the k-core of the ratings, pruning users and items until convergence."""
    return f"""
    WITH RECURSIVE thinned AS (
        SELECT DISTINCT user_id, item_id, NULL::BIGINT AS n_before {RATINGS}
        UNION ALL
        SELECT user_id, item_id, count(*) OVER () FROM thinned
        QUALIFY count(*) OVER () IS DISTINCT FROM n_before
            AND count(*) OVER (PARTITION BY user_id) >= {min_items}
            AND count(*) OVER (PARTITION BY item_id) >= {min_users}
    )
    FROM ({RATINGS})
    SEMI JOIN (FROM thinned QUALIFY count(*) OVER (PARTITION BY n_before) = n_before)
    USING (user_id, item_id)"""


RATING_CORE_JOB = k_core_sql(10, 10)
