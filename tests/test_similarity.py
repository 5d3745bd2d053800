"""Compare the pruned similarity searches with brute-force all-pairs results."""

import math
import random
from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tagloom.functions.scores import single_cell_nmi
from tagloom.operators.cooccurrence import mine_association_rules, find_frequent_pairs
from tagloom.operators.graph import select_strongest_edges
from tagloom.operators.overlap import (
    SetIndex,
    every_pair,
    generate_candidate_pairs,
    min_overlap_for_fraction,
)
from tagloom.operators.similar_items import find_similar_items
from tagloom.operators.similarity import (
    SimilarityGraph,
    MinHashSimilarityGraph,
    related_tags,
)
from tagloom.session import overridden
from tagloom.sources.scratch import materialize
from tests.support import assert_same_rows, create_df, tuples

ITEM_TAGS_SCHEMA = "item_id bigint, tag string"


@pytest.fixture(scope="module")
def postings() -> set[tuple[int, str]]:
    """Return skewed (item, tag) pairs.

    Includes three hot items, a few very common tags, tags with identical item sets,
    and items with identical or large tag sets.
    """
    rng = random.Random(3)
    pairs = {(item, "everywhere") for item in range(70)} | {
        (item, "also") for item in range(70)
    }
    pairs |= {
        (item, f"common{n}") for n in range(4) for item in rng.sample(range(50), 25)
    }
    pairs |= {(item, f"genre{n}") for n in range(14) for item in range(50, 64)}
    pairs |= {
        (item, f"genre{n}") for item in range(64, 70) for n in rng.sample(range(14), 8)
    }
    for n in range(90):
        items = rng.sample(range(3), rng.randint(0, 3)) + rng.sample(
            range(50), rng.randint(0, 2)
        )
        pairs |= {(item, f"t{n}") for item in items}
    return pairs


@pytest.fixture(scope="module")
def item_tags(spark, postings):
    return materialize(create_df(spark, postings, ITEM_TAGS_SCHEMA))


def overlaps(pairs) -> list[tuple]:
    """Return ``(left, right, n_left, n_right, n_shared)`` for each ordered pair of intersecting sets."""
    sets = defaultdict(set)
    for member, set_id in pairs:
        sets[set_id].add(member)
    return [
        (left, right, len(sets[left]), len(sets[right]), len(sets[left] & sets[right]))
        for left, right in permutations(sets, 2)
        if sets[left] & sets[right]
    ]


def scores(postings) -> list[tuple]:
    n = len({item for item, _ in postings})
    return [
        (left, right, 2 * c * math.log(n * c / (a * b)) / normalizer, c)
        for left, right, a, b, c in overlaps(postings)
        if (normalizer := a * math.log(n / a) + b * math.log(n / b))
    ]


def reference_edges_above_threshold(postings, threshold: float) -> list[tuple]:
    return [
        (src, dst, sim)
        for src, dst, sim, _ in scores(postings)
        if (len(src), src) > (len(dst), dst) and round(sim, 12) > threshold
    ]


def top(rows: list[tuple], sort_key, k: int) -> list[tuple]:
    groups = defaultdict(list)
    for row in sorted(rows, key=sort_key):
        groups[row[0]].append(row[1:])
    return [
        (key, i + 1, *row)
        for key, group in groups.items()
        for i, row in enumerate(group[:k])
    ]


def test_nmi_matches_known_values(spark):
    cases = [
        (1, 1, 1, 1.0),
        (2, 1, 1, 0.644330447013867),
        (3, 2, 2, 0.7797954637182125),
        (3, 3, 2, 0.6234832567815315),
        (5, 4, 3, 0.6225648010606067),
        (6, 5, 5, 0.8957548527042196),
        (1569, 1569, 1569, None),
    ]
    counts_df = create_df(spark, [case[:3] for case in cases], "a int, b int, c int")
    assert_same_rows(
        counts_df.select("*", single_cell_nmi(*map(F.col, "abc"), 1569)), cases
    )


@pytest.mark.parametrize(
    "threshold, max_hot_keys", [(0.3, 1000), (0.6, 1000), (0.6, 2)]
)
def test_edges_match_brute_force(
    spark, tiny_limits, postings, item_tags, threshold, max_hot_keys
):
    with overridden(spark, {"spark.tagloom.maxHotKeys": str(max_hot_keys)}):
        graph = SimilarityGraph(item_tags, threshold)
        expected = reference_edges_above_threshold(postings, threshold)
        assert_same_rows(graph.edges(), expected)

    all_edges = create_df(spark, expected, "src string, dst string, sim double")
    expected_strongest = tuples(select_strongest_edges(all_edges).drop("n_edges"))
    assert_same_rows(
        select_strongest_edges(graph.merge_edges()).drop("n_edges"), expected_strongest
    )


def test_candidate_pruning_is_unaffected_by_max_hot_keys(
    spark, tiny_limits, postings, item_tags
):
    def count_candidates() -> int:
        def generate_prefix_candidates(tags):
            prefixes = index.crowded_prefixes(tags, min_overlap_for_fraction(0.9))
            return generate_candidate_pairs(prefixes, prefixes)

        index = SetIndex(item_tags, "tag", "item_id")
        return index.overlaps(
            index.sets, generate_prefix_candidates, every_pair
        ).count()

    n_candidates = count_candidates()
    assert n_candidates < len(overlaps(postings)) / 2
    with overridden(spark, {"spark.tagloom.maxHotKeys": "2"}):
        assert count_candidates() == n_candidates


def test_merging_tags_of_hot_item_needs_one_edge_per_tag(spark):
    single_use_tags = spark.range(20_000).select(
        F.lit(0).alias("item_id"), F.hex("id").alias("tag")
    )
    item_tags = single_use_tags.union(
        create_df(spark, [(1, "elsewhere")], ITEM_TAGS_SCHEMA)
    )
    graph = SimilarityGraph(item_tags)
    assert graph.merge_edges().count() == 19_999
    assert tuples(graph.count_edges([0.9])) == [(0.9, 20_000 * 19_999 // 2)]


def test_minhash_edges_have_no_false_positives_and_high_recall(postings, item_tags):
    expected = {
        (src, dst): sim
        for src, dst, sim in reference_edges_above_threshold(postings, 0.6)
    }
    actual = tuples(MinHashSimilarityGraph(item_tags).edges())
    assert_same_rows(actual, {(src, dst, expected[src, dst]) for src, dst, _ in actual})
    assert len(actual) >= 0.95 * len(expected)
    assert sum(sim < 0.8 for *_, sim in actual) >= 0.9 * sum(
        sim < 0.8 for sim in expected.values()
    )


@pytest.mark.parametrize("threshold", [0.0, 1.5])
def test_rejects_out_of_range_thresholds(item_tags, threshold):
    with pytest.raises(ValueError, match="threshold"):
        SimilarityGraph(item_tags, threshold)


def test_related_tags_match_brute_force(tiny_limits, postings, item_tags):
    expected = top(
        scores(postings), lambda row: (-round(row[2], 12), -row[3], row[1]), 2
    )
    assert_same_rows(related_tags(item_tags, k=2), expected)


@pytest.mark.parametrize("min_jaccard", [0.25, 0.5])
def test_similar_items_match_brute_force(tiny_limits, postings, item_tags, min_jaccard):
    pairs = overlaps((tag, item) for item, tag in postings)
    scored_pairs = [(left, right, c, c / (a + b - c)) for left, right, a, b, c in pairs]
    similar_pairs = [pair for pair in scored_pairs if pair[3] >= min_jaccard]
    expected = top(similar_pairs, lambda row: (-row[3], -row[2], row[1]), 3)
    assert_same_rows(find_similar_items(item_tags, 3, min_jaccard), expected)


def test_association_rules_match_brute_force(tiny_limits, postings, item_tags):
    rules = [
        (antecedent, consequent, c, c / a)
        for antecedent, consequent, a, _, c in overlaps(postings)
    ]
    expected = [rule for rule in rules if rule[2] >= 2 and rule[3] >= 0.6]
    assert_same_rows(mine_association_rules(item_tags, 2, 0.6), expected)


def test_frequent_pairs_match_brute_force(tiny_limits, postings, item_tags):
    expected = [
        (src, dst, c)
        for src, dst, _, _, c in overlaps(postings)
        if c >= 14 and (len(src), src) > (len(dst), dst)
    ]
    assert_same_rows(find_frequent_pairs(item_tags, min_support=0.2), expected)
