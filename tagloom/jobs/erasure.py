"""A store of events and the tag tables derived from them, with support for user erasure.

Events are bucketed by user and the derived tables by tag, so an erasure rewrites only the affected
buckets. It runs in two phases, and repeating the call recovers from an interruption in either:

1. Stage: the new bucket contents are written to ``staged``. The live tables are not modified.
2. Commit: the buckets are listed in ``pending.json``, then replaced. Reads fail until all are done.

Neither ``staged`` nor ``pending.json`` contains any data of the erased users, including their ids.
A run deletes ``staged`` only if it created it. A directory left behind by an interrupted run is
overwritten by every later erasure.
"""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.cleaning import clean_tags
from tagloom.operators.merging import merge_by_usage
from tagloom.operators.profiles import user_tag_weights, diff_weights
from tagloom.operators.ratings import filter_valid_ratings
from tagloom.operators.similarity import DEFAULT_THRESHOLD, validate_threshold
from tagloom.operators.skew import KeySet
from tagloom.operators.vocabulary import (
    canonicalize_tags,
    count_item_tags,
    subtract_item_tags,
)
from tagloom.parallel import map_concurrently, run_concurrently
from tagloom.sources import files
from tagloom.sources.buckets import BucketedTable, use_concurrent_writers
from tagloom.sources.exchange import ITEM_TAGS, TAG_MAPPING, USER_TAGS
from tagloom.sources.scratch import (
    materialize,
    materialize_with_count,
    scratch_scope,
    write_table,
)
from tagloom.sources.tables import RATINGS_SCHEMA, TAG_EVENTS_SCHEMA, empty_table
from tagloom.tuning import get_shuffle_partitions

# Table name -> (schema, bucketing column).
TABLES = {
    "tag_events": (TAG_EVENTS_SCHEMA, "user_id"),
    "ratings": (RATINGS_SCHEMA, "user_id"),
    "unmerged_item_tags": (ITEM_TAGS.schema, "tag"),
    "mapping": (TAG_MAPPING.schema, "tag"),
    "item_tags": (ITEM_TAGS.schema, "tag"),
    "weights": (USER_TAGS.schema, "tag"),
}
CHANGES_SCHEMA = "user_id bigint, tag string, old_weight double, new_weight double"

_SETTINGS = "settings.json"
_PENDING = "pending.json"
_STAGED = "staged"
_CHANGES = "changes"
_STOP_WORDS = "stop_words"


@dataclass(frozen=True)
class StoreSettings:
    """Settings used to build a store, which every erasure must reuse."""

    threshold: float
    n_buckets: int


@dataclass(frozen=True)
class TagStore:
    """The ``TABLES`` stored under one directory. Supports only one writer at a time."""

    spark: SparkSession
    folder: str
    settings: StoreSettings

    @staticmethod
    def build(
        folder: str,
        tag_events: DataFrame,
        ratings: DataFrame,
        stop_words: DataFrame,
        threshold: float = DEFAULT_THRESHOLD,
        n_buckets: int | None = None,
    ) -> "TagStore":
        """Write the raw events and build the derived tables, overwriting any existing store."""
        validate_threshold(threshold)
        spark = ratings.sparkSession
        store = TagStore(
            spark,
            folder,
            StoreSettings(threshold, n_buckets or get_shuffle_partitions(spark)),
        )
        for control_file in (_SETTINGS, _PENDING):
            files.write_note(spark, store.path(control_file), "")

        def write_tag_tables() -> DataFrame:
            events = store.table("tag_events").write(tag_events)
            words = write_table(stop_words.select("word"), store.path(_STOP_WORDS))
            unmerged = materialize(count_item_tags(clean_tags(events, words)))
            derived = _derive_from(unmerged, threshold)
            map_concurrently(
                spark, lambda name: store.table(name).write(derived[name]), derived
            )
            return derived["item_tags"]

        with scratch_scope(spark), use_concurrent_writers(spark):
            write_ratings = partial(store.table("ratings").write, ratings)
            item_tags, stored_ratings = run_concurrently(
                spark, write_tag_tables, write_ratings
            )
            weights = user_tag_weights(filter_valid_ratings(stored_ratings), item_tags)
            store.table("weights").write(weights)
        write_table(empty_table(spark, CHANGES_SCHEMA), store.path(_CHANGES))
        files.write_note(
            spark, store.path(_SETTINGS), json.dumps(asdict(store.settings))
        )
        return store

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a fully built store."""
        return bool(files.read_control_file(spark, files.join(folder, _SETTINGS)))

    @staticmethod
    def open(spark: SparkSession, folder: str) -> "TagStore":
        """Open an existing store."""
        if not (
            settings := files.read_control_file(spark, files.join(folder, _SETTINGS))
        ):
            raise FileNotFoundError(f"no complete store in {folder}")
        return TagStore(spark, folder, StoreSettings(**json.loads(settings)))

    def read(self, name: str) -> DataFrame:
        """Read one of the ``TABLES``. Raises if an erasure has not finished committing."""
        if self.pending_buckets():
            raise RuntimeError(
                f"an erasure in {self.folder} is unfinished: run it again"
            )
        return self.table(name).read()

    def last_changes(self) -> DataFrame:
        """Return the weight changes from the most recent erasure that matched any rows."""
        return self.spark.read.schema(CHANGES_SCHEMA).parquet(self.path(_CHANGES))

    def pending_buckets(self) -> dict[str, list[int]]:
        """Return the buckets that an unfinished erasure is replacing, keyed by table name."""
        try:
            return json.loads(
                files.read_control_file(self.spark, self.path(_PENDING)) or "{}"
            )
        except json.JSONDecodeError:
            # A truncated file means the commit never started, so nothing is pending.
            return {}

    def path(self, *names: str) -> str:
        """Return a path under the store directory."""
        return files.join(self.folder, *names)

    def table(self, name: str, staged: bool = False) -> BucketedTable:
        """Return the live table, or its staging table if ``staged`` is set."""
        folder = self.path(_STAGED, name) if staged else self.path(name)
        return BucketedTable(self.spark, folder, *TABLES[name], self.settings.n_buckets)


def erase_users(
    spark: SparkSession, store_dir: str, user_ids: Iterable[int] | DataFrame
) -> DataFrame:
    """Delete these users' tag events and ratings, and update all derived tables to match.

    ``user_ids`` may be a DataFrame with a ``user_id`` column. Unknown, duplicate and null ids have
    no effect, and rows with a null user are kept. Tags may merge differently afterwards, so any
    user's weights can change. Returns ``user_id, tag, old_weight, new_weight`` for the remaining
    users' changed weights, or no rows if no user matched. An interrupted erasure is completed
    first, and its changes are returned unless ``user_ids`` triggers another erasure.
    """
    store = TagStore.open(spark, store_dir)
    if not isinstance(user_ids, DataFrame):
        user_ids = spark.createDataFrame(
            pa.table({"user_id": pa.array(user_ids, pa.int64())})
        )
    staging = files.OutputPathGuard(spark, store.path(_STAGED))
    has_changed = _commit_pending_buckets(store)
    with scratch_scope(spark), use_concurrent_writers(spark):
        buckets = _ErasureStager(store, KeySet(user_ids.select("user_id"))).run()
    if buckets:
        files.write_note(spark, store.path(_PENDING), json.dumps(buckets))
        has_changed = _commit_pending_buckets(store)
        staging.remove()
    return store.last_changes() if has_changed else empty_table(spark, CHANGES_SCHEMA)


def _commit_pending_buckets(store: TagStore) -> bool:
    """Replace pending buckets with their staged versions and return whether any were pending."""
    pending = store.pending_buckets()

    def replace_buckets(name: str) -> None:
        store.table(name).replace(pending[name], store.table(name, staged=True).read())

    if pending:
        with use_concurrent_writers(store.spark):
            map_concurrently(store.spark, replace_buckets, pending)
        files.write_note(store.spark, store.path(_PENDING), "")
    return bool(pending)


def _derive_from(unmerged: DataFrame, threshold: float) -> dict[str, DataFrame]:
    mapping = merge_by_usage(unmerged, threshold)
    item_tags = materialize(canonicalize_tags(unmerged, mapping).drop("n_replaced"))
    return {"unmerged_item_tags": unmerged, "mapping": mapping, "item_tags": item_tags}


def _symmetric_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows present in exactly one input. Both inputs must be deduplicated."""
    return (
        old.unionByName(new)
        .groupBy(*old.columns)
        .count()
        .where("count = 1")
        .drop("count")
    )


class _ErasureStager:
    """Runs the staging phase of an erasure, without modifying the live tables."""

    def __init__(self, store: TagStore, erased_users: KeySet):
        self.store = store
        self.erased = erased_users
        self.buckets = {}

    def run(self) -> dict[str, list[int]]:
        """Stage all tables and return their affected buckets, or ``{}`` if no user matches."""
        spark = self.store.spark
        event_tables = ("tag_events", "ratings")
        (tag_events, n_tag_events), (ratings, n_ratings) = map_concurrently(
            spark, self._find, event_tables
        )
        if not n_tag_events and not n_ratings:
            return {}
        (item_tags, changed_item_tags), *_ = run_concurrently(
            spark,
            partial(self._stage_tags, tag_events),
            partial(self._stage_events, "tag_events", tag_events),
            partial(self._stage_events, "ratings", ratings),
        )
        self._stage_weights(ratings, item_tags, changed_item_tags.select("tag"))
        return self.buckets

    def _find(self, name: str) -> tuple[DataFrame, int]:
        table = self.store.table(name)
        candidate_rows = table.read(table.buckets_for(self.erased.values))
        return materialize_with_count(self.erased.holding(candidate_rows))

    def _stage_events(self, name: str, erased_rows: DataFrame) -> None:
        table = self.store.table(name)
        self.buckets[name] = table.buckets_for(erased_rows)
        remaining = self.erased.lacking(table.read(self.buckets[name]))
        self.store.table(name, staged=True).write(remaining)

    def _stage_tags(self, erased_events: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the new merged counts and the changed rows. Only erased events are re-cleaned."""
        store = self.store
        stop_words = store.spark.read.schema("word string").parquet(
            store.path(_STOP_WORDS)
        )
        removed, n_removed = materialize_with_count(
            count_item_tags(clean_tags(erased_events, stop_words))
        )
        old = {
            n: store.table(n).read()
            for n in ("unmerged_item_tags", "mapping", "item_tags")
        }
        remaining = subtract_item_tags(old["unmerged_item_tags"], removed)
        # Every score depends on the number of tagged items, so all merges are recomputed.
        new = (
            _derive_from(materialize(remaining), store.settings.threshold)
            if n_removed
            else old
        )

        def stage_table(name: str) -> DataFrame:
            table = store.table(name)
            changed = _symmetric_difference(old[name], new[name])
            changed = materialize(changed) if n_removed else changed.limit(0)
            self.buckets[name] = table.buckets_for(changed)
            in_affected_bucket = table.bucket().isin(*self.buckets[name])
            store.table(name, staged=True).write(new[name].where(in_affected_bucket))
            return changed

        changes_by_table = dict(
            zip(old, map_concurrently(store.spark, stage_table, old))
        )
        return new["item_tags"], changes_by_table["item_tags"]

    def _stage_weights(
        self, ratings: DataFrame, item_tags: DataFrame, changed_tags: DataFrame
    ) -> None:
        """Recompute the affected buckets from the ratings to avoid accumulating rounding error."""
        store = self.store
        table = self.store.table("weights")
        rated_tags = KeySet(ratings.select("item_id")).holding(
            store.table("item_tags").read()
        )
        buckets = self.buckets["weights"] = table.buckets_for(
            changed_tags.union(rated_tags.select("tag"))
        )
        remaining = self.erased.lacking(
            filter_valid_ratings(store.table("ratings").read())
        )
        new = user_tag_weights(
            remaining, item_tags.where(table.bucket().isin(*buckets))
        )
        new = store.table("weights", staged=True).write(new)
        changed_keys = KeySet(changed_tags)
        old = self.erased.lacking(changed_keys.holding(table.read(buckets)))
        write_table(diff_weights(old, changed_keys.holding(new)), store.path(_CHANGES))
