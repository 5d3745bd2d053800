"""Small input tables with heavily skewed keys and many edge-case values.

All data, including the malformed lines, is synthetic.
"""

import random
from datetime import date, timedelta
from pathlib import Path

from tagloom.sources.tables import TABLE_SCHEMAS
from tests.support import write_parquet

USERS = [593, 9, 10, -4, 2**40, *range(20, 45)]
ITEMS = [47, 96, -1, 2**63 - 1, *range(100, 140)]

EDGE_CASE_TAGS = [
    None,
    "",
    " \t",
    "The",
    "DVD",
    "null",
    "a::b",
    ":x",
    "x:",
    "100%",
    "%3A",
    'say "hi"',
    "back\\slash",
    "Sea-Fog",
    "sea\u00a0fog",
    "café",
    "cafe\u0301",
    "cafe",
    "море",
    "моря",
    "海の霧",
    "\U0001f600\U0001f601\U0001f602",
    "\U0001f600\U0001f601\uffee",
    "\ufeff!",
    "bad bad bad plot on the sea",
    "lighthouse keeper",
    "lighthouse keepers",
    "lihgthouse keeper",
    "q" * 300,
    "q" * 299 + "r",
]

MALFORMED_TAG_LINES = [
    "userId,movieId,tag,timestamp",
    "",
    "   ",
    "\t",
    "1,47,short",
    "1,,orphan,5",
    "x, +047 ,padded,y",
    "1,99999999999999999999,overlong,5",
    '1,47,"dark, funny",5',
    '1,"47","say ""hi""",5',
    '1,47,"unclosed,5',
    '1,47,in"side,5',
    '1,47,"",',
    "1,47,,5",
]

MALFORMED_RATING_LINES = [
    "user::item::rating::ts",
    "",
    "1::47",
    "1,47,3",
    "::47::3",
    "1:::47::3",
    "1::47::NaN::5",
    "1::47::3,5::5",
    "1::47::1e999",
    "1::47::4d",
    "1.0::47::4",
    " +01 :: 47 :: 3.5e+00 ::never::extra",
    "1::47::4.",
    "1::47::.5::",
    "1::47::-2",
]


def _sample_ts_and_load_date(rng: random.Random) -> tuple[int | None, date]:
    event_date = date(2024, 6, 20) + timedelta(rng.choice([0, 3, 4, 11, 12, 110]))
    ts = (event_date - date(1970, 1, 1)).days * 86_400 + rng.choice(
        [0, 1800, 3600, 3601, 86_399]
    )
    load_date = event_date + timedelta(rng.choice([0, 0, 0, 1, 7, 8, -1]))
    return rng.choice([ts] * 20 + [None]), load_date


def _sample_skewed(rng: random.Random, values: list) -> object:
    """Return the first value 33% of the time, None 2% of the time, and otherwise a uniform sample."""
    return rng.choices([values[0], rng.choice(values), None], [33, 65, 2])[0]


def _make_line_archive(
    rng: random.Random, lines: list[str], file_names: list[str]
) -> list[tuple]:
    return [
        (3 * index, rng.choice(file_names), line) for index, line in enumerate(lines)
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeklm", k=rng.randint(2, 12))) for _ in range(70)]
    tags = words + EDGE_CASE_TAGS
    rating_values = [0.5, 1.0, 2.5, 3.0, 4.0, 4.5, 5.0] * 4 + [0.0, -1.0, 10.0, None]
    rating_values += [float("nan"), float("inf")]

    def make_event(value: object) -> tuple:
        return (
            _sample_skewed(rng, USERS),
            _sample_skewed(rng, ITEMS),
            value,
            *_sample_ts_and_load_date(rng),
        )

    tag_events = [make_event(tag) for tag in EDGE_CASE_TAGS]
    tag_events += [make_event(_sample_skewed(rng, tags)) for _ in range(260)]
    ratings = [make_event(rng.choice(rating_values)) for _ in range(300)]
    ratings += [(9, 96, 4.0, 1_718_841_600, date(2024, 6, 20))] * 40
    ratings += [
        (77, 47, 0.0, None, date(2024, 6, 20)),
        (78, 47, -1.0, 5, date(2024, 7, 1)),
    ]
    # Just dense enough to leave a k-core after pruning the last user and then the last item.
    dense_pairs = [
        (user, item)
        for user in range(11)
        for item in range(11)
        if abs(user - item) < 10
    ]
    dense_pairs.remove((10, 1))
    ratings += [
        (500 + u, 500 + i, (u * i % 9 + 1) / 2, None, date(2024, 6, 20))
        for u, i in dense_pairs
    ]

    similarities = [0.3, 0.6, 0.7, 0.75, 0.8, 0.9, 0.95, 1.0] * 3 + [
        0.0,
        -1.0,
        85.0,
        float("nan"),
        None,
    ]
    links = [
        (_sample_skewed(rng, words), rng.choice(words), rng.choice(similarities))
        for _ in range(70)
    ]
    links += [
        (f"link{n + 1:02}", f"link{n:02}", rng.choice([0.7, 0.9, 1.0]))
        for n in range(30)
    ]
    synonyms = [
        (_sample_skewed(rng, words), _sample_skewed(rng, words)) for _ in range(40)
    ]

    tag_lines = [f"{user},{item},{tag},{ts}" for user, item, tag, ts, _ in tag_events]
    rating_lines = [
        f"{user}::{item}::{rating}::{ts}" for user, item, rating, ts, _ in ratings
    ]
    reg_params = ["0.01", "1e-02", " .1", "1", "0.5"]
    grid_lines = [
        "rank\tlambda\trmse",
        "",
        "4\t0.1",
        "4\t0.1\tnan",
        "4\t0.1\t0.7\textra",
    ] + [
        f"{rng.choice([2, 4, 10])}\t{rng.choice(reg_params)}\t{rng.choice([0.8, 0.85, 0.9])}"
        for _ in range(60)
    ]
    return {
        "ratings": ratings,
        "tag_events": tag_events + tag_events[:20],
        "tag_lines": _make_line_archive(
            rng, tag_lines + MALFORMED_TAG_LINES * 2, ["a.csv", "_b.csv", "007"]
        ),
        "rating_lines": _make_line_archive(
            rng, rating_lines + MALFORMED_RATING_LINES, ["r.dat", ".s", "1.0"]
        ),
        "grid_lines": _make_line_archive(
            rng, grid_lines, ["run1.tsv", "run1.tsv", "run2.tsv", "run3.tsv"]
        ),
        "tag_links": links,
        "tag_synonyms": synonyms + synonyms[:5],
        "stop_words": [("a",), ("on",), ("the",)],
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet, leaving those not in ``tables`` empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)
