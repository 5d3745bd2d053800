"""Brute-force DuckDB SQL reference implementations of the corpus queries with exact results."""


def _split_words_sql(table: str, key: str, pattern: str, fold_case: bool) -> str:
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text_expr = (
        f"translate(text, '{uppercase}', '{uppercase.lower()}')"
        if fold_case
        else "text"
    )
    return f"SELECT {key}, regexp_extract_all(coalesce({text_expr}, ''), '{pattern}') AS w FROM {table}"


_ALPHANUMERIC_RUN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UNSPACED_RUN = r"[^\x20\x09-\x0D]+"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS ({_split_words_sql("documents", "doc_id", _ALPHANUMERIC_RUN, fold_case=True)}),
items AS ({_split_words_sql("benchmark", "item_id", _ALPHANUMERIC_RUN, fold_case=True)}),
windows AS (
    SELECT item_id, least(len(w), 13) AS n,
        unnest([array_to_string(w[p:p + 12], ' ') FOR p IN range(1, greatest(len(w) - 11, 2))]) AS s
    FROM items WHERE len(w) > 0),
passages AS (
    SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS first_word,
        unnest([array_to_string(w[p:p + n - 1], ' ') FOR p IN range(1, len(w) - n + 2)]) AS s
    FROM docs, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n, list_distinct(list(item_id::VARCHAR)) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(first_word, first_word + n)) AS word
        FROM passages JOIN windows USING (n, s))
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(item_ids), ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE docs AS ({_split_words_sql("documents", "doc_id", _UNSPACED_RUN, fold_case=True)}),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[p:p + 4], ' ') FOR p IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM docs WHERE len(w) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (s)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reached AS (
    SELECT doc_id, doc_id AS one FROM docs
    UNION
    SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
    min(one) AS component_id, doc_id = min(one) AS kept
FROM reached r GROUP BY doc_id
"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH docs AS ({_split_words_sql("documents", "doc_id", _UNSPACED_RUN, fold_case=False)}),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 48)) AS first_word,
        unnest([md5(array_to_string(w[p:p + 49], ' ')) FOR p IN range(1, len(w) - 48)]) AS s
    FROM docs),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_word, first_word + 50)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY s))),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM docs)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

# Covers the ``document_quality`` columns through ``base_failed``. The rest need a fitted model.
DOCUMENT_QUALITY_COUNTS = f"""
WITH docs AS ({_split_words_sql("documents", "doc_id, text", _UNSPACED_RUN, fold_case=False)}),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) - 3)) AS first_word,
        unnest([w[p:p + 4] FOR p IN range(1, len(w) - 3)]) AS run
    FROM docs),
repeated AS (
    SELECT DISTINCT doc_id, unnest(range(first_word, first_word + 5)) AS place
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)),
lines AS (
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '{_UNSPACED_RUN}'))
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
    coalesce(len(regexp_extract_all(text, '[#*$%&|<>]')), 0) AS n_symbols,
    (SELECT count(*) - count(DISTINCT line) FROM lines l WHERE l.doc_id = d.doc_id) AS n_dup_lines,
    (SELECT count(*) FROM repeated r WHERE r.doc_id = d.doc_id) AS n_repeat_words,
    len(w) < 10 OR 5 * (SELECT count(*) FROM repeated r WHERE r.doc_id = d.doc_id) > len(w)
        AS base_failed
FROM docs d
"""
