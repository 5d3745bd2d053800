import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.operators.spelling import fuzzy_pairs, typo_pairs
from tests.support import assert_same_rows, create_df


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_spelling_pairs(tags, predicate) -> list[tuple]:
    sorted_tags = sorted(set(tags), key=lambda tag: (len(tag), tag))
    return [
        (src, dst, distance, 1 - distance / len(src))
        for dst, src in combinations(sorted_tags, 2)
        if predicate(len(src), distance := edit_distance(src, dst))
    ]


def create_tags_df(spark, tags):
    return create_df(spark, [(tag,) for tag in tags], "tag string")


def add_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "a", "é"]) + text[pos + rng.randint(0, 1) :]
    return text


def test_fuzzy_pairs_match_known_examples(spark):
    tags = "zombies zombie good god café cafe dream drama superheroes superhero form from".split()
    expected = [
        ("zombies", "zombie", 1, 6 / 7),
        ("good", "god", 1, 0.75),
        ("café", "cafe", 1, 0.75),
    ]
    assert_same_rows(
        fuzzy_pairs(create_tags_df(spark, [*tags, "good", "", None])), expected
    )


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.sets(
        st.text("ab \U0001f600", min_size=1, max_size=11), min_size=80, max_size=120
    )
)
def test_fuzzy_pairs_match_brute_force(spark, tags):
    expected = brute_force_spelling_pairs(
        tags, lambda length, distance: length <= 10 and 5 * distance < 2 * length
    )
    assert_same_rows(fuzzy_pairs(create_tags_df(spark, tags)), expected)


def test_fuzzy_pairs_respect_custom_max_length_and_max_ratio(spark, tiny_limits):
    rng = random.Random(1)
    tags = [add_typos(rng, "abracadabra"[: rng.randint(3, 11)]) for _ in range(120)]
    expected = brute_force_spelling_pairs(
        tags, lambda length, distance: length <= 12 and 4 * distance < length
    )
    assert_same_rows(
        fuzzy_pairs(create_tags_df(spark, tags), max_length=12, max_ratio=0.25),
        expected,
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_typo_pairs_match_brute_force_with_shared_segments(
    spark, tiny_limits, max_edits
):
    rng = random.Random(2)
    phrases = [
        "aaaaaaaaaaa",
        "ten letters",
        *(f"based on a {suffix}" for suffix in ("play", "poem")),
    ]
    tags = [add_typos(rng, phrase) for phrase in phrases for _ in range(30)]
    expected = brute_force_spelling_pairs(
        tags, lambda length, distance: length > 10 and distance <= max_edits
    )
    assert_same_rows(
        typo_pairs(create_tags_df(spark, tags), max_edits=max_edits), expected
    )


def test_detects_typos_at_both_ends_of_very_long_tag(spark):
    text = "".join(random.Random(4).choices("abcdef", k=5000))
    tags_df = create_tags_df(spark, [text, f"x{text}y", f"{text}zzz"])
    assert_same_rows(typo_pairs(tags_df), [(f"x{text}y", text, 2, 1 - 2 / 5002)])
