"""Queries that persist a result, apply incremental loads or user erasures and report changes."""

from collections.abc import Iterable, Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.jobs.erasure import TagStore, erase_users
from tagloom.jobs.incremental import (
    DictionaryStore,
    MappingStore,
    ProfileStore,
    SimilarityStore,
    diff_edges,
    date_to_load_id,
    list_load_quarters,
)
from tagloom.parallel import map_concurrently
from tagloom.plans.catalogue import CUTOFF, Catalogue
from tagloom.sources.scratch import prompt_cleanup

_INITIAL_LOAD = 0


def incremental_similarity_refresh(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Apply the loads since ``cutoff`` and label each similarity edge added, dropped or kept."""
    data = Catalogue(spark, data_dir)
    store = SimilarityStore(spark, data.output())
    store.apply(_INITIAL_LOAD, data.as_of(cutoff).occurrences)
    old_edges = store.publish("initial")
    for quarter, quarter_filter in _iter_quarter_filters(
        data.table("tag_events"), since=cutoff
    ):
        store.apply(date_to_load_id(quarter), data.occurrences.where(quarter_filter))
    return diff_edges(old_edges, store.publish("refreshed"))


def incremental_profile_refresh(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Apply the loads since ``cutoff`` and return each user tag weight with its previous value."""
    data = Catalogue(spark, data_dir)
    snapshot = data.as_of(cutoff)
    store = ProfileStore(spark, data.output())
    store.apply(_INITIAL_LOAD, snapshot.ratings, snapshot.occurrences)
    old_weights = store.weights.read().withColumnRenamed("weight", "old_weight")

    load_dates = data.table("ratings").select("load_date")
    load_dates = load_dates.union(data.table("tag_events").select("load_date"))
    for quarter, quarter_filter in _iter_quarter_filters(load_dates, since=cutoff):
        ratings = data.ratings.where(quarter_filter)
        occurrences = data.occurrences.where(quarter_filter)
        store.apply(date_to_load_id(quarter), ratings, occurrences)
    with prompt_cleanup(spark):
        store.weights.compact()
    joined = store.weights.read().join(old_weights, ["user_id", "tag"], "left")
    return joined.select("user_id", "tag", "old_weight", "weight")


def tag_dictionary_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tag dictionary by quarterly appends, recording each tag's first load quarter."""
    data = Catalogue(spark, data_dir)
    store = DictionaryStore(spark, data.output("dictionary"))
    for quarter, quarter_filter in _iter_quarter_filters(data.table("tag_events")):
        store.apply(quarter, data.occurrences.where(quarter_filter))
    return store.entries.read()


def mapping_release_upsert(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Publish the tag mapping as of ``cutoff``, upsert the latest one and return the changes."""
    data = Catalogue(spark, data_dir)
    old_mapping, new_mapping = map_concurrently(
        spark, lambda snapshot: snapshot.mapping, [data.as_of(cutoff), data]
    )
    store = MappingStore(spark, data.output("mapping"))
    store.publish(1, old_mapping)
    return store.publish(2, new_mapping)


def user_erasure_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    user_ids: Iterable[int] = (208, 593),
) -> DataFrame:
    """Erase users from the stored events and tag tables and return other users' weight changes."""
    data = Catalogue(spark, data_dir, output_dir)
    store_dir = data.output("store")
    if not TagStore.exists(spark, store_dir):
        TagStore.build(
            store_dir, *map(data.table, ["tag_events", "ratings", "stop_words"])
        )
    return erase_users(spark, store_dir, user_ids)


def _iter_quarter_filters(
    rows: DataFrame, since: date | None = None
) -> Iterator[tuple[date, Column]]:
    """Yield each quarter that has rows loaded on or after ``since``, with a filter for those rows.

    The filter is a range predicate on ``load_date`` so that it can be pushed down to the scan.
    """
    load_date = F.col("load_date")
    is_new = load_date >= since if since else F.lit(True)
    for quarter in list_load_quarters(rows.where(is_new)):
        next_quarter = F.add_months(F.lit(quarter), 3)
        yield quarter, is_new & (load_date >= quarter) & (load_date < next_quarter)
