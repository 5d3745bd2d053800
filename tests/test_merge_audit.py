from math import log

from tagloom.operators.merge_audit import audit_merges
from tests.support import assert_same_rows, create_df

SYNONYMS_SCHEMA = "tag string, preferred_tag string"

# "mist" and "fog" have identical item sets. "haze" is similar to both, but is an exact match for "smog".
ITEMS_BY_TAG = {
    "fog": range(5),
    "mist": range(5),
    "haze": range(1, 6),
    "smog": range(1, 6),
}
ITEMS_BY_TAG |= {"sea": range(4, 30), "sun": range(30, 100)}


def test_audit_classifies_each_merge_outcome(spark):
    rows = [(item, tag, 1) for tag, items in ITEMS_BY_TAG.items() for item in items]
    item_tags = create_df(spark, rows, "item_id bigint, tag string, freq bigint")
    mapping = create_df(
        spark, [("mist", "fog"), ("smog", "haze")], "tag string, canonical_tag string"
    )
    synonyms = [
        ("fog", "mist"),
        ("mist", "fog"),
        ("smog", "mist"),
        ("fog", "sea"),
        ("sun", "mist"),
    ]
    synonyms += [("Fog", "fog"), ("sun", "sun"), (None, "sun"), ("fog", "sea")]
    audit_df = audit_merges(
        create_df(spark, synonyms, SYNONYMS_SCHEMA), item_tags, mapping
    )
    assert_same_rows(
        audit_df,
        [
            ("mist", "fog", "fog", "fog", 5, 1.0, "merged"),
            ("smog", "mist", "haze", "fog", 4, 8 * log(16) / (10 * log(20)), "split"),
            (
                "sea",
                "fog",
                "sea",
                "fog",
                1,
                2 * log(1 / 1.3) / log(20**5 / 0.26**26),
                "weak",
            ),
            ("mist", "sun", "fog", "sun", 0, None, "no_shared_item"),
            ("fog", "Fog", "fog", None, 0, None, "unused"),
        ],
    )
    assert audit_merges(
        create_df(spark, [], SYNONYMS_SCHEMA), item_tags, mapping
    ).isEmpty()
