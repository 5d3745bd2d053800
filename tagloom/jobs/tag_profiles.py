"""Pipeline that builds a weighted tag profile for every user from raw tag and rating files."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tagloom.jobs.ingest import ingest_afresh, read_ingested
from tagloom.jobs.stages import (
    CompletedStage,
    StageRunner,
    files_fingerprint,
    table_fingerprint,
)
from tagloom.operators.cleaning import clean_tags
from tagloom.operators.merging import merge_tags
from tagloom.operators.profiles import compute_sorted_weights
from tagloom.operators.similarity import (
    DEFAULT_THRESHOLD,
    SimilarityGraph,
    validate_threshold,
)
from tagloom.operators.vocabulary import canonicalize_tags, count_item_tags
from tagloom.parallel import run_concurrently
from tagloom.sources import feeds
from tagloom.sources.exchange import ITEM_TAGS, SIMILARITY_EDGES, TAG_MAPPING, USER_TAGS
from tagloom.sources.scratch import materialize, scratch_scope, write_table


def build_tag_profiles(
    spark: SparkSession,
    tags_path: str,
    ratings_path: str,
    output_dir: str,
    stop_words: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Run any incomplete stages and return the written user tag weights.

    The stages write to these subdirectories of ``output_dir``:

    ==============  ==================================================
    ``tags``        typed tag events and the rejected lines
    ``ratings``     typed ratings and the rejected lines
    ``similarity``  ``src::dst::sim`` for all similar tags
    ``mapping``     ``tag::canonical_tag`` for the merged tags
    ``item_tags``   ``item::tag::freq`` over the merged vocabulary
    ``user_tags``   ``user::tag::weight``, ordered by user id and tag
    ``tables``      intermediate Parquet tables passed between stages
    ==============  ==================================================
    """
    validate_threshold(threshold)
    runner = StageRunner(spark, output_dir)
    with scratch_scope(spark):
        item_tags_stage, ratings_stage = run_concurrently(
            spark,
            lambda: _merge_item_tags(runner, tags_path, stop_words, threshold),
            lambda: _run_load_stage(runner, feeds.RATINGS, ratings_path),
        )

        def write_user_tags(folder: str) -> None:
            ratings = read_ingested(spark, feeds.RATINGS, ratings_stage.folder)
            weights = compute_sorted_weights(
                ratings, _read_intermediate_table(runner, "item_tags")
            )
            USER_TAGS.write(weights, folder, is_ordered=True)

        user_tags_stage = runner.run(
            "user_tags", (item_tags_stage, ratings_stage), write_user_tags
        )
    return USER_TAGS.read(spark, user_tags_stage.folder)


def _read_intermediate_table(runner: StageRunner, name: str) -> DataFrame:
    schema = {"merge_edges": SIMILARITY_EDGES, "item_tags": ITEM_TAGS}[name].schema
    return runner.spark.read.schema(schema).parquet(runner.folder(f"tables/{name}"))


def _run_load_stage(runner: StageRunner, feed: feeds.Feed, path: str) -> CompletedStage:
    ingest_fn = partial(ingest_afresh, runner.spark, feed, path)
    return runner.run(feed.name, files_fingerprint(runner.spark, path), ingest_fn)


def _merge_item_tags(
    runner: StageRunner, tags_path: str, stop_words: DataFrame, threshold: float
) -> CompletedStage:
    """Run the stages that do not depend on ratings, and return the ``item_tags`` stage."""
    spark = runner.spark
    tags_stage = _run_load_stage(runner, feeds.TAGS, tags_path)

    @cache
    def get_unmerged_counts() -> DataFrame:
        events = read_ingested(spark, feeds.TAGS, tags_stage.folder)
        return materialize(count_item_tags(clean_tags(events, stop_words)))

    def write_similarity(folder: str) -> None:
        graph = SimilarityGraph(get_unmerged_counts(), threshold)
        merge_edges = graph.merge_edges()
        run_concurrently(
            spark,
            lambda: SIMILARITY_EDGES.write(graph.edges(), folder),
            lambda: write_table(merge_edges, runner.folder("tables/merge_edges")),
        )

    parameters = (table_fingerprint(stop_words), threshold)
    similarity_stage = runner.run(
        "similarity", (tags_stage, parameters), write_similarity
    )

    def write_mapping(folder: str) -> None:
        TAG_MAPPING.write(
            merge_tags(_read_intermediate_table(runner, "merge_edges"), threshold),
            folder,
        )

    mapping_stage = runner.run("mapping", similarity_stage, write_mapping)

    def write_item_tags(folder: str) -> None:
        merged = canonicalize_tags(
            get_unmerged_counts(), TAG_MAPPING.read(spark, mapping_stage.folder)
        )
        ITEM_TAGS.write(write_table(merged, runner.folder("tables/item_tags")), folder)

    return runner.run("item_tags", mapping_stage, write_item_tags)
