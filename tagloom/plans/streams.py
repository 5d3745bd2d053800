"""Queries that backfill a streaming job from the input tables and return its stored result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.factorization import fit_factors
from tagloom.plans.catalogue import CUTOFF, Catalogue
from tagloom.sources.scratch import new_scratch_path
from tagloom.streaming.matches import TagRatingMatches
from tagloom.streaming.ratings import CurrentRatings, PredictionError, UserTagWeights
from tagloom.streaming.replay import replay_files, replay_tables
from tagloom.streaming.tag_counts import ItemTagCounts, WeeklyTagCounts


def stream_item_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the count and latest timestamp per item and tag as raw tag files arrive."""
    catalogue = Catalogue(spark, data_dir)
    job = ItemTagCounts(
        spark,
        stop_words=catalogue.table("stop_words"),
        **_create_backfill_dirs(spark, "inbox")
    )
    return replay_files(job, catalogue.table("tag_lines"))


def stream_weekly_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tag usage per event-time week, dropping duplicate and late events."""
    catalogue = Catalogue(spark, data_dir)
    stop_words = catalogue.table("stop_words")
    job = WeeklyTagCounts(
        spark, stop_words=stop_words, **_create_backfill_dirs(spark, "inbox")
    )
    return replay_tables(job, {job.inbox: catalogue.table("tag_events")})


def stream_user_tag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each user's tag weights incrementally as ratings arrive."""
    catalogue = Catalogue(spark, data_dir)
    job = UserTagWeights(
        spark, item_tags=catalogue.item_tags, **_create_backfill_dirs(spark, "inbox")
    )
    return replay_tables(job, {job.inbox: catalogue.table("ratings")})


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest rating per user and item, handling updates, duplicates and late rows."""
    job = CurrentRatings(spark, **_create_backfill_dirs(spark, "inbox"))
    return replay_tables(job, {job.inbox: Catalogue(spark, data_dir).table("ratings")})


def stream_tag_rating_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tag events to ratings for the same user and item within one hour of each other."""
    catalogue = Catalogue(spark, data_dir)
    job = TagRatingMatches(
        spark, **_create_backfill_dirs(spark, "tags_inbox", "ratings_inbox")
    )
    tables = {
        job.tags_inbox: catalogue.table("tag_events"),
        job.ratings_inbox: catalogue.table("ratings"),
    }
    return replay_tables(job, tables)


def stream_prediction_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train on ratings before the cutoff and report daily coverage and error on the rest."""
    catalogue = Catalogue(spark, data_dir, output_dir)
    model = fit_factors(catalogue.as_of(cutoff).ratings).save(catalogue.output("model"))
    job = PredictionError(spark, model=model, **_create_backfill_dirs(spark, "inbox"))
    holdout_ratings = catalogue.table("ratings").where(F.col("load_date") >= cutoff)
    return replay_tables(job, {job.inbox: holdout_ratings})


def _create_backfill_dirs(spark: SparkSession, *inboxes: str) -> dict[str, str]:
    """Return fresh scratch paths, since a backfill needs empty inputs and no checkpoint."""
    return {name: new_scratch_path(spark, name) for name in (*inboxes, "output_dir")}
