import random
from functools import cache

import pytest

from tagloom.operators import graph
from tagloom.operators.graph import (
    links_to_edges,
    select_strongest_edges,
    find_connected_components,
)
from tagloom.operators.merging import merge_tags
from tests.support import assert_same_rows, create_df

EDGES_SCHEMA = "src string, dst string, sim double"


def mapping(spark, edges, threshold=0.6):
    return merge_tags(create_df(spark, edges, EDGES_SCHEMA), threshold).select(
        "tag", "canonical_tag"
    )


def reference_merge(parent_edges: list[tuple], threshold: float) -> list[tuple]:
    parent_of = {src: (dst, sim) for src, dst, sim in parent_edges}

    @cache
    def get_merge_strength(tag: str) -> float | None:
        child_strengths = [
            get_merge_strength(child)
            for child, (parent, _) in parent_of.items()
            if parent == tag
        ]
        strength = min([1.0, *filter(None, child_strengths)]) * parent_of[tag][1]
        return strength if round(strength, 12) >= threshold else None

    def find_root(tag: str) -> tuple[str, int, float]:
        if tag not in parent_of or not get_merge_strength(tag):
            return tag, 0, 1.0
        root, hops, strength = find_root(parent_of[tag][0])
        return root, hops + 1, strength * parent_of[tag][1]

    return [
        (tag, parent, *find_root(tag))
        for tag, parent, _ in reversed(parent_edges)
        if get_merge_strength(tag)
    ]


def test_similarity_decays_along_a_path(spark):
    edges = [
        ("noir", "grim", 0.45),
        ("noir", "bleak", 0.65),
        ("bleak", "grim", 0.85),
        ("bleak", "sad", 0.3),
        ("witty", "funny", 0.75),
        ("funny", "light", 0.65),
    ]
    expected = [("noir", "grim"), ("bleak", "grim"), ("witty", "funny")]
    assert_same_rows(mapping(spark, edges, threshold=0.5), expected)


def test_new_chain_starts_after_similarity_drops_below_threshold(spark):
    edges = [(src, dst, 0.7) for src, dst in ("ed", "dc", "cb", "ba")]
    assert_same_rows(mapping(spark, edges), [("e", "d"), ("c", "b")])


def test_merges_when_path_similarity_equals_threshold(spark):
    assert 0.7 * 0.7 < 0.49
    edges = [("c", "b", 0.7), ("b", "a", 0.7)]
    assert_same_rows(mapping(spark, edges, threshold=0.49), [("c", "a"), ("b", "a")])


@pytest.mark.parametrize("threshold", [0.3, 0.6])
def test_deep_and_wide_forests_match_reference_implementation(spark, threshold):
    rng = random.Random(5)
    similarities = [0.5, 0.6, 0.75, 0.8, 0.9, 0.95, 0.99, 1.0, 1.0, 1.0]
    parent_edges = [
        (
            f"{max_offset}/{n}",
            f"{max_offset}/{rng.randint(max(0, n - max_offset), n - 1)}",
            rng.choice(similarities),
        )
        for max_offset in (1, 2, 3, 5, 10, 200)
        for n in range(1, 200)
    ]
    merged_df = merge_tags(create_df(spark, parent_edges, EDGES_SCHEMA), threshold)
    assert_same_rows(merged_df, reference_merge(parent_edges, threshold))


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    monkeypatch.setattr(graph, "MAX_PASSES", 13)
    edges = [(f"{n + 1:04}", f"{n:04}", 0.7) for n in range(4000)]
    assert_same_rows(mapping(spark, edges), [edge[:2] for edge in edges[1::2]])


def test_cycle_raises_error(spark, monkeypatch):
    monkeypatch.setattr(graph, "MAX_PASSES", 3)
    with pytest.raises(ValueError, match="cycle"):
        mapping(spark, [("a", "b", 0.9), ("b", "a", 0.9)])


def test_empty_graph_has_no_merges_or_components(spark):
    assert mapping(spark, []).count() == 0
    assert find_connected_components(create_df(spark, [], EDGES_SCHEMA)).count() == 0


def test_links_are_cleaned_and_ties_prefer_shorter_tag(spark):
    links = [
        ("zz", "long", 0.8),
        ("long", "zz", 0.2),
        ("long", "aaa", 0.8 + 1e-14),
        ("long", "long", 1.0),
        ("long", None, 1.0),
        *[("long", "b", sim) for sim in (0.0, -1.0, 85.0, float("nan"), None)],
    ]
    edges = links_to_edges(
        create_df(spark, links, "tag_a string, tag_b string, sim double")
    )
    assert_same_rows(select_strongest_edges(edges), [("long", "zz", 0.8, 2)])


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = [f"c{n:03}" for n in range(300)]
    random.Random(6).shuffle(chain)
    spokes = [f"s{n:02}" for n in range(50)]
    links = [*zip(chain, chain[1:]), *[("the hub", spoke) for spoke in spokes]]
    links_df = create_df(
        spark,
        [(*link, 0.9) for link in links],
        "tag_a string, tag_b string, sim double",
    )
    expected = [(tag, "c000", 300) for tag in chain]
    expected += [(tag, "s00", 51) for tag in ["the hub", *spokes]]
    assert_same_rows(find_connected_components(links_to_edges(links_df)), expected)
