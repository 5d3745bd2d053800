"""Tag models recover known structure in synthetic data and generalize to held-out data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.operators.synonyms import rank_synonym_candidates
from tagloom.operators.tag_predictions import predict_new_items
from tagloom.operators.topics import fit_topics
from tagloom.plans.catalogue import Catalogue
from tagloom.session import overridden
from tests.support import LOW_THRESHOLDS_CONF, assert_same_rows, create_df, tuples

ITEM_TAGS_SCHEMA = "item_id bigint, tag string, freq bigint"


def test_topics_recover_synthetic_themes_regardless_of_partitioning(spark):
    rng = random.Random(8)
    themes = ["sea", "space", "crime"]
    rows = [
        (item, f"{themes[item % 3]} {n}", rng.randint(1, 3))
        for item in range(240)
        for n in rng.sample(range(10), 5)
    ]
    rows += [(item, f"one-off {item}", 1) for item in range(240)]
    topics = fit_topics(
        create_df(spark, rows, ITEM_TAGS_SCHEMA), n_topics=3, n_leading_tags=5
    )

    topic_theme_pairs = {
        (topic, tag.split()[0]) for topic, _, tag, _ in tuples(topics.tags)
    }
    assert sorted(theme for _, theme in topic_theme_pairs) == sorted(themes)
    dominant_topics = tuples(
        topics.items.groupBy("item_id").agg(F.max_by("topic", "share"))
    )
    assert all(
        (topic, themes[item % 3]) in topic_theme_pairs
        for item, topic in dominant_topics
    )

    with overridden(spark, LOW_THRESHOLDS_CONF | {"spark.tagloom.blockRatings": "500"}):
        partitioned = fit_topics(
            create_df(spark, rows, ITEM_TAGS_SCHEMA), n_topics=3, n_leading_tags=5
        )
    assert_same_rows(
        partitioned.tags.drop("weight"), tuples(topics.tags.drop("weight"))
    )
    shares, partitioned_shares = (
        {r[:2]: r[2] for r in tuples(t.items)} for t in (topics, partitioned)
    )
    assert partitioned_shares == pytest.approx(shares, abs=1e-4)


def test_synonyms_are_learned_from_noisy_labels(spark):
    rng = random.Random(11)
    words = [
        "".join(rng.choices("abcdefghijklmnop", k=rng.choice([7, 14])))
        for _ in range(40)
    ]
    rows = {(item, word, 5) for word in words for item in rng.sample(range(60), 4)}
    rows |= {
        (min(i for i, tag, _ in rows if tag == word), f"{word}é", 1) for word in words
    }
    known_pairs = [(f" {word.upper()}É", word) for word in words[:25]] * 2
    known_pairs += [
        (words[0], f"{words[0]}é"),
        (None, words[1]),
        (words[2], words[2]),
        ("old", "gone"),
    ]

    synonyms_df = create_df(spark, known_pairs, "tag string, preferred_tag string")
    ranked_df = rank_synonym_candidates(
        create_df(spark, rows, ITEM_TAGS_SCHEMA), synonyms_df
    )
    top_df = ranked_df.where(F.col("pos") <= 15).select("src", "dst")
    assert_same_rows(top_df, [(f"{word}é", word) for word in words[25:]])


def test_held_out_synonyms_rank_near_the_top(spark, medium_tables):
    catalogue = Catalogue(spark, medium_tables)
    vocabulary = {tag for (tag,) in tuples(catalogue.item_tags.select("tag"))}
    known_pairs = {frozenset(pair) for pair in tuples(catalogue.table("tag_synonyms"))}
    in_vocab_pairs = sorted(
        sorted(pair) for pair in known_pairs if len(pair & vocabulary) == 2
    )
    train_df = create_df(spark, in_vocab_pairs[::2], "tag string, preferred_tag string")
    held_out_pairs = set(map(frozenset, in_vocab_pairs[1::2]))

    ranked_rows = sorted(tuples(rank_synonym_candidates(catalogue.item_tags, train_df)))
    top_decile = {frozenset(row[1:3]) for row in ranked_rows[: len(ranked_rows) // 10]}
    assert len(held_out_pairs & top_decile) >= 0.7 * len(held_out_pairs)


def test_cold_start_items_are_predicted_from_user_preferences_and_tags(spark):
    item_tag_rows = [(item, "sea" if item % 2 else "space", 1) for item in range(24)]
    train_rows = [
        (u, i, 5.0 if (u + i) % 2 else 1.0) for u in range(10) for i in range(20)
    ]
    test_pairs = [(0, 21), (0, 23), (0, 22), (1, 22), (0, 99), (99, 21), (99, 99)]
    predictions_df = predict_new_items(
        create_df(spark, train_rows, "user_id bigint, item_id bigint, rating double"),
        create_df(spark, test_pairs, "user_id bigint, item_id bigint"),
        create_df(spark, item_tag_rows, ITEM_TAGS_SCHEMA),
    )
    predictions = {
        (user, item): prediction for user, item, prediction in tuples(predictions_df)
    }
    assert predictions[0, 21] == predictions[0, 23] > 4.5
    assert predictions[0, 22] < 1.5 and predictions[1, 22] > 4.5
    assert predictions[0, 99] == predictions[99, 21] == predictions[99, 99] == 3.0
