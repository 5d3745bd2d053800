"""Queries for tag-to-tag and item-to-item similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import cooccurrence, similarity, spelling
from tagloom.operators.dictionary import build_dictionary, encode_edges
from tagloom.operators.similar_items import find_similar_items
from tagloom.operators.similarity import SimilarityGraph, MinHashSimilarityGraph
from tagloom.operators.synonyms import rank_synonym_candidates
from tagloom.operators.topics import fit_topics
from tagloom.plans.catalogue import Catalogue
from tagloom.sources.exchange import SIMILARITY_EDGES
from tagloom.sources.scratch import materialize, write_table


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all co-occurring tag pairs with their per-tag and joint item counts."""
    return cooccurrence.count_tag_pairs(Catalogue(spark, data_dir).item_tags)


def approx_frequent_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tag pairs that co-occur on at least 0.2% of items."""
    pairs = cooccurrence.find_frequent_pairs(Catalogue(spark, data_dir).item_tags)
    return pairs.withColumnRenamed("n_both", "est_both")


def tag_similarity_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write tag pairs with similarity above 0.6 as ``src::dst::sim`` and read them back."""
    catalogue = Catalogue(spark, data_dir, output_dir)
    return SIMILARITY_EDGES.publish(
        SimilarityGraph(catalogue.item_tags).edges(), catalogue.output("edges")
    )


def approx_similarity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all pairs with similarity above 0.6 by scoring MinHash candidates exactly."""
    return MinHashSimilarityGraph(Catalogue(spark, data_dir).item_tags).edges()


def encoded_similarity_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the similarity graph encoded as integer ids, along with its tag dictionary."""
    catalogue = Catalogue(spark, data_dir, output_dir)
    dictionary = write_table(
        build_dictionary(catalogue.item_tags), catalogue.output("dictionary")
    )
    encoded_edges = encode_edges(
        SimilarityGraph(catalogue.item_tags).edges(), dictionary
    )
    return write_table(encoded_edges, catalogue.output("edges"))


def shared_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items shared by each pair of similar tags, to explain its score."""
    item_tags = Catalogue(spark, data_dir).item_tags
    return cooccurrence.collect_shared_items(
        materialize(SimilarityGraph(item_tags).edges()), item_tags
    )


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's top ten related tags for browsing, ignoring the merge threshold."""
    return similarity.related_tags(Catalogue(spark, data_dir).item_tags)


def item_tag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing tags that one of an item's tags implies with confidence of at least 0.5."""
    return cooccurrence.suggest_tags(Catalogue(spark, data_dir).item_tags)


def similar_items_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top ten matches with a Jaccard similarity of at least 0.5."""
    return find_similar_items(Catalogue(spark, data_dir).item_tags)


def fuzzy_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of tags of up to ten characters with a normalized edit distance below 0.4."""
    return spelling.fuzzy_pairs(Catalogue(spark, data_dir).occurrences)


def long_tag_typo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tag pairs within edit distance two whose longer tag exceeds ten characters."""
    return spelling.typo_pairs(Catalogue(spark, data_dir).occurrences)


def spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a more frequent spelling for each short tag that has one."""
    return spelling.suggest_spelling_corrections(Catalogue(spark, data_dir).item_tags)


def learned_synonym_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank new candidate synonym pairs by their resemblance to the curated synonyms."""
    catalogue = Catalogue(spark, data_dir)
    return rank_synonym_candidates(catalogue.item_tags, catalogue.table("tag_synonyms"))


def tag_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each item's distribution over twelve learned topics, with each topic's top tags."""
    catalogue = Catalogue(spark, data_dir, output_dir)
    topics = fit_topics(catalogue.item_tags)
    leading_tags = F.sort_array(F.collect_list(F.struct("pos", "tag")))["tag"].alias(
        "leading_tags"
    )
    topic_labels = (
        write_table(topics.tags, catalogue.output("topic_tags"))
        .groupBy("topic")
        .agg(leading_tags)
    )
    item_topics = write_table(topics.items, catalogue.output("item_topics"))
    return item_topics.join(F.broadcast(topic_labels), "topic", "left").select(
        *item_topics.columns, "leading_tags"
    )
