"""The rules that several queries share, as DuckDB SQL. Each function wraps its arguments."""

_TOKEN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\p{Z}\t-\r\x1c-\x1f\x85]+"
TOKENS = f"regexp_extract_all(lower(tag), '{_TOKEN}')"

IS_STOP_TERM = """(
    tag IN (SELECT word FROM stop_words)
    OR regexp_full_match(tag, '[ -~]')
    OR tag IN ('''''', '100', '250', '300', 'based', 'best', 'book', 'dvd', 'dvds', 'film',
               'films', 'good', 'less', 'movie', 'title', 'top')
)"""

BEFORE_CUTOFF = "load_date < DATE '2024-07-01'"

NMI = """2 * n_both * ln(n * n_both / (n_src * n_dst))
    / nullif(n_src * ln(n / n_src) + n_dst * ln(n / n_dst), 0)"""


def terms_sql(events: str) -> str:
    """The events with one row per term, stop terms included."""
    return f"""
    WITH tokenized AS (
        SELECT * EXCLUDE (tag), {TOKENS} AS tokens
        FROM ({events}) WHERE item_id IS NOT NULL
    )
    SELECT * EXCLUDE (tokens), len(tokens) <= 3 AS is_whole,
           unnest(if(len(tokens) <= 3, [array_to_string(tokens, ' ')], tokens)) AS tag
    FROM tokenized WHERE len(tokens) > 0"""


def occurrences_sql(events: str) -> str:
    """The terms that remain after cleaning."""
    return f"SELECT * FROM ({terms_sql(events)}) WHERE NOT {IS_STOP_TERM}"


def item_tags_sql(events: str) -> str:
    """The item-by-tag counts."""
    return f"SELECT item_id, tag, count(*) AS freq FROM ({occurrences_sql(events)}) GROUP BY ALL"


def scored_pairs_sql(item_tags: str) -> str:
    """All co-occurring pairs with their counts and their score."""
    return f"""
    WITH sized AS (
        SELECT item_id, tag, count(*) OVER (PARTITION BY tag) AS size FROM ({item_tags})
    ),
    counted AS (
        SELECT a.tag AS src, b.tag AS dst, a.size AS n_src, b.size AS n_dst, count(*) AS n_both
        FROM sized a JOIN sized b USING (item_id)
        WHERE (length(a.tag), a.tag) > (length(b.tag), b.tag)
        GROUP BY ALL
    )
    SELECT counted.*, {NMI} AS sim
    FROM counted, (SELECT count(DISTINCT item_id) AS n FROM sized)"""


def edges_sql(item_tags: str, threshold: float = 0.6) -> str:
    """The pairs that score above a threshold."""
    return f"""
    SELECT src, dst, sim FROM ({scored_pairs_sql(item_tags)}) WHERE round(sim, 12) > {threshold}"""


def strongest_edges_sql(edges: str) -> str:
    """The best edge that leaves each tag."""
    return f"""
    SELECT src, dst, sim, count(*) OVER (PARTITION BY src) AS n_edges FROM ({edges})
    QUALIFY row_number() OVER (PARTITION BY src ORDER BY round(sim, 12) DESC, length(dst), dst) = 1
    """


def merge_tags_sql(edges: str, threshold: float = 0.6) -> str:
    """The merged tags, settled level by level from the deepest."""
    return f"""
    WITH RECURSIVE parents AS MATERIALIZED ({strongest_edges_sql(edges)}),
    levels AS (
        SELECT src, dst, sim, 1 AS depth FROM parents WHERE dst NOT IN (SELECT src FROM parents)
        UNION ALL
        SELECT p.src, p.dst, p.sim, l.depth + 1 FROM parents p JOIN levels l ON p.dst = l.src
    ),
    offers AS (
        SELECT *, sim AS offer FROM levels WHERE depth = (SELECT max(depth) FROM levels)
        UNION ALL
        SELECT l.src, l.dst, l.sim, l.depth,
               l.sim * coalesce(min(o.offer) FILTER (round(o.offer, 12) >= {threshold}), 1)
        FROM levels l LEFT JOIN offers o ON o.dst = l.src
        WHERE l.depth = (SELECT max(depth) - 1 FROM offers)
        GROUP BY l.src, l.dst, l.sim, l.depth
    ),
    merged AS MATERIALIZED (SELECT * FROM offers WHERE round(offer, 12) >= {threshold}),
    paths AS (
        SELECT src AS tag, dst AS parent, dst AS canonical_tag, 1 AS hops, sim AS strength
        FROM merged
        UNION ALL
        SELECT tag, parent, dst, hops + 1, strength * sim
        FROM paths JOIN merged ON src = canonical_tag
    )
    SELECT * FROM paths WHERE canonical_tag NOT IN (SELECT src FROM merged)"""


def merged_item_tags_sql(item_tags: str) -> str:
    """The item-by-tag counts over the merged vocabulary."""
    return f"""
    SELECT item_id, coalesce(canonical_tag, tag) AS tag, sum(freq)::BIGINT AS freq
    FROM ({item_tags}) LEFT JOIN ({merge_tags_sql(edges_sql(item_tags))}) USING (tag)
    GROUP BY 1, 2"""


def weights_sql(ratings: str, item_tags: str) -> str:
    """The user tag weights with the sums behind them."""
    return f"""
    SELECT user_id, tag, sum(rating * freq) AS weight, sum(freq)::BIGINT AS exposure,
           count(*) AS n_ratings
    FROM ({ratings}) JOIN ({item_tags}) USING (item_id) GROUP BY ALL"""


def random_split_sql(rows: str, columns: str) -> str:
    """The rows with their side of the random split, for values that both engines spell alike."""
    return f"""
    SELECT {columns},
           if(('0x' || md5(concat_ws(':', 42, copy, {columns}))[:8])::BIGINT < 0.8 * 2 ** 32,
              'train', 'test') AS split
    FROM (SELECT *, row_number() OVER (PARTITION BY {columns}) AS copy FROM ({rows}))"""


OCCURRENCES = occurrences_sql("FROM tag_events")
ITEM_TAGS = item_tags_sql("FROM tag_events")
MERGED_ITEM_TAGS = merged_item_tags_sql(ITEM_TAGS)
RATINGS = "FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"
WEIGHTS = weights_sql(RATINGS, ITEM_TAGS)
