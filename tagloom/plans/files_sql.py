"""DuckDB reference SQL for the file-based queries."""

from tagloom.plans.catalogue_sql import (
    ITEM_TAGS,
    WEIGHTS,
    item_tags_sql,
    merged_item_tags_sql,
    random_split_sql,
    weights_sql,
)

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_QUOTED_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 4)


def _parse_integer_sql(field_index: int) -> str:
    return f"""
    if(regexp_full_match(f[{field_index}], ' *[+-]?[0-9]+ *'), TRY_CAST(f[{field_index}] AS BIGINT), NULL)"""


def _parse_number_sql(field_index: int) -> str:
    value = f"TRY_CAST(f[{field_index}] AS DOUBLE)"
    return f"if(regexp_full_match(f[{field_index}], '{_NUMBER_PATTERN}') AND isfinite({value}), {value}, NULL)"


_TAG_FIELDS = f"""
{_parse_integer_sql(1)} AS user_id, {_parse_integer_sql(2)} AS item_id, f[3] AS tag, {_parse_integer_sql(4)} AS ts"""

_PARSED_TAGS = f"""
SELECT *, CASE WHEN trim(line, ' ') = '' THEN 'blank' WHEN len(f) <> 4 THEN 'field_count'
               WHEN item_id IS NULL THEN 'bad_id' ELSE 'ok' END AS status
FROM (SELECT *, {_TAG_FIELDS} FROM (SELECT *, string_split(line, ',') AS f FROM tag_lines))"""

_PARSED_RATINGS = f"""
SELECT *, CASE WHEN trim(line, ' ') = '' THEN 'blank' WHEN len(f) < 3 THEN 'field_count'
               WHEN user_id IS NULL OR item_id IS NULL THEN 'bad_id'
               WHEN rating IS NULL THEN 'bad_rating' ELSE 'ok' END AS status
FROM (
    SELECT *, {_parse_integer_sql(1)} AS user_id, {_parse_integer_sql(2)} AS item_id, {_parse_number_sql(3)} AS rating,
           {_parse_integer_sql(4)} AS ts
    FROM (SELECT *, string_split(line, '::') AS f FROM rating_lines)
)"""

_TUNING_LOGS = f"""
SELECT * FROM (
    SELECT line_id, file_name, {_parse_integer_sql(1)} AS rank, {_parse_number_sql(2)} AS reg_param,
           {_parse_number_sql(3)} AS rmse
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM grid_lines)
) WHERE rank IS NOT NULL AND reg_param IS NOT NULL AND rmse IS NOT NULL"""

INGEST_TAG_FILES = f"""
SELECT file_name, user_id, item_id, tag, ts FROM ({_PARSED_TAGS}) WHERE status = 'ok'"""

INGEST_RATING_FILES = f"""
SELECT file_name, user_id, item_id, rating, ts FROM ({_PARSED_RATINGS}) WHERE status = 'ok'"""

INGEST_QUOTED_TAG_FILES = f"""
WITH records AS (
    SELECT file_name, status <> 'ok' AS rescued,
           regexp_extract(line, '^{_QUOTED_RECORD_PATTERN}$', ['a', 'b', 'c', 'd']) AS r
    FROM ({_PARSED_TAGS}) WHERE regexp_full_match(line, '{_QUOTED_RECORD_PATTERN}')
),
unquoted AS (
    SELECT file_name, rescued,
           [if(x[1] = '"', replace(x[2:-2], '""', '"'), x) FOR x IN [r.a, r.b, r.c, r.d]] AS f
    FROM records
)
SELECT * FROM (SELECT file_name, {_TAG_FIELDS}, rescued FROM unquoted) WHERE item_id IS NOT NULL"""

INPUT_LINE_AUDIT = f"""
SELECT feed, file_name, status, count(*) AS n_lines, count(*) - count(DISTINCT line) AS n_repeats,
       min(line_id) AS first_line_id
FROM (
    SELECT 'tags' AS feed, file_name, status, line, line_id FROM ({_PARSED_TAGS})
    UNION ALL
    SELECT 'ratings', file_name, status, line, line_id FROM ({_PARSED_RATINGS})
) GROUP BY ALL"""

TAG_PROFILE_JOB = f"""
SELECT user_id, tag, weight
FROM ({weights_sql(INGEST_RATING_FILES, merged_item_tags_sql(item_tags_sql(INGEST_TAG_FILES)))})"""

RATING_SPLIT_JOB = random_split_sql("FROM rating_lines", "line")

RMSE_CURVES_JOB = f"""
SELECT file_name, reg_param,
       row_number() OVER (PARTITION BY file_name, reg_param ORDER BY rank, rmse) AS pos, rank, rmse
FROM ({_TUNING_LOGS}) WHERE reg_param IN (0.01, 0.1, 1.0)"""

GRID_SETTING_LEADERBOARD = f"""
WITH results AS (
    SELECT file_name, rank, reg_param, arg_max(rmse, line_id) AS rmse
    FROM ({_TUNING_LOGS}) GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY rmse, rank, reg_param DESC) AS pos
    FROM results
)
SELECT rank, reg_param, count(*) AS n_runs, avg(rmse) AS mean_rmse, min(rmse) AS min_rmse,
       count(*) FILTER (pos = 1) AS n_wins
FROM placed GROUP BY ALL"""

ITEM_TAG_FILE_HANDOFF = ITEM_TAGS

USER_TAG_FILE_HANDOFF = f"""
SELECT user_id, tag, weight, row_number() OVER (ORDER BY user_id, tag) AS pos FROM ({WEIGHTS})"""
