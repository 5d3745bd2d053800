"""Stores that are updated incrementally, one load at a time, without rereading earlier events.

Load ids are strictly increasing. Applying a load is idempotent: reapplying a completed or
interrupted load leaves the same state as applying it once.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.calendar import load_quarter
from tagloom.operators.dictionary import build_dictionary
from tagloom.operators.profiles import rated_item_tags, user_tag_weights
from tagloom.operators.similarity import DEFAULT_THRESHOLD, SimilarityGraph
from tagloom.operators.skew import lookup
from tagloom.operators.vocabulary import count_item_tags
from tagloom.parallel import run_concurrently
from tagloom.sources import files
from tagloom.sources.exchange import ITEM_TAGS, SIMILARITY_EDGES, TAG_MAPPING, USER_TAGS
from tagloom.sources.scratch import materialize, scratch_scope, tidy_scope, write_table
from tagloom.sources.upserts import (
    UpsertTable,
    make_append_reducer,
    latest,
    make_sum_reducer,
)


def list_load_quarters(rows: DataFrame) -> list[date]:
    """Return the sorted start dates of the calendar quarters in which rows were loaded."""
    return sorted(row[0] for row in rows.select(load_quarter()).distinct().collect())


def date_to_load_id(day: date) -> int:
    """Convert a date to a YYYYMMDD load id, such as 20240701."""
    return day.year * 10_000 + day.month * 100 + day.day


def _item_tags_table(spark: SparkSession, folder: str) -> UpsertTable:
    reducer = make_sum_reducer(["item_id", "tag"], ["freq"])
    return UpsertTable(
        spark, files.join(folder, "item_tags"), ITEM_TAGS.schema, reducer
    )


class SimilarityStore:
    """Tag similarity over all applied loads.

    The state holds item-tag counts rather than pair counts, which are quadratic in the number of
    tags per item. Every score depends on the number of items, so all edges are rescored anyway.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD
    ):
        self._spark = spark
        self._folder = folder
        self._threshold = threshold
        self.item_tags = _item_tags_table(spark, folder)

    def apply(self, load_id: int, occurrences: DataFrame) -> None:
        """Upsert the counts of a load's cleaned tags into the state."""
        self.item_tags.upsert(load_id, count_item_tags(occurrences))

    def publish(self, release: str) -> DataFrame:
        """Write the edges of the current state to ``edges/<release>`` and return them."""
        self.item_tags.compact()
        with scratch_scope(self._spark):
            graph = SimilarityGraph(self.item_tags.read(), self._threshold)
            return write_table(graph.edges(), self._edges_folder(release))

    def published(self, release: str) -> DataFrame:
        """Read the edges of a published release."""
        return self._spark.read.schema(SIMILARITY_EDGES.schema).parquet(
            self._edges_folder(release)
        )

    def _edges_folder(self, release: str) -> str:
        return files.join(self._folder, "edges", release)


def diff_edges(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return all edges of two releases with both scores and a status: added, dropped or kept."""
    status = F.when(F.isnull("old_sim"), "added").when(F.isnull("new_sim"), "dropped")
    return (
        old.withColumnRenamed("sim", "old_sim")
        .join(new.withColumnRenamed("sim", "new_sim"), ["src", "dst"], "full")
        .withColumn("status", status.otherwise("kept"))
    )


def _filter_to_changed_items(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Filter stored rows to the items in ``changes``, so that only those rows are shuffled."""
    changed_items = materialize(changes.select("item_id").distinct())
    return lookup(stored, changed_items, ["item_id"], "left_semi")


class ProfileStore:
    """User tag weights over all applied loads: the product of the rating and item-tag matrices.

    Both matrices are stored alongside the weights.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._item_tags = _item_tags_table(spark, folder)
        self._rating_sums = UpsertTable(
            spark,
            files.join(folder, "rating_sums"),
            "user_id bigint, item_id bigint, rating double",
            make_sum_reducer(["user_id", "item_id"], ["rating"]),
        )
        self.weights = UpsertTable(
            spark,
            files.join(folder, "weights"),
            USER_TAGS.schema,
            make_sum_reducer(["user_id", "tag"], ["weight"]),
        )

    def apply(self, load_id: int, ratings: DataFrame, occurrences: DataFrame) -> None:
        """Add the load's delta to the weights: new ratings * all tags + old ratings * new tags."""
        completed_loads = self.weights.versions()
        if load_id in completed_loads:
            return
        if interrupted := set(self._rating_sums.versions()) - {
            *completed_loads,
            load_id,
        }:
            raise ValueError(
                f"load {min(interrupted)} was interrupted and must be applied first"
            )
        with tidy_scope(ratings.sparkSession):
            self._rating_sums.upsert(load_id, self._rating_sums.fold(ratings))
            self._item_tags.upsert(load_id, count_item_tags(occurrences))
            self.weights.upsert(load_id, self._weight_changes(load_id))

    def _weight_changes(self, load_id: int) -> DataFrame:
        new_ratings = self._rating_sums.changes(load_id)
        new_tags = self._item_tags.changes(load_id)
        if not self.weights.versions():
            return user_tag_weights(new_ratings, new_tags)
        # The product is linear in both factors, so their stored deltas need no pre-aggregation.
        all_tags = self._item_tags.read_unfolded(before=load_id + 1)
        old_ratings = self._rating_sums.read_unfolded(before=load_id)
        from_new_ratings, from_new_tags = run_concurrently(
            new_ratings.sparkSession,
            lambda: rated_item_tags(
                new_ratings, _filter_to_changed_items(all_tags, new_ratings)
            ),
            lambda: rated_item_tags(
                _filter_to_changed_items(old_ratings, new_tags), new_tags
            ),
        )
        contributions = from_new_ratings.unionByName(from_new_tags)
        return self.weights.fold(
            contributions.withColumnRenamed("contribution", "weight")
        )


class DictionaryStore:
    """An append-only tag dictionary. Assigned ids never change."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        schema = "tag string, tag_id bigint, first_load date"
        self.entries = UpsertTable(spark, folder, schema, make_append_reducer())

    def apply(self, load_date: date, tags: DataFrame) -> None:
        """Assign the next available ids to the load's new tags, in code-point order."""
        load_id = date_to_load_id(load_date)
        if load_id in self.entries.versions():
            return
        existing = self.entries.read()
        with scratch_scope(self._spark):
            new_tags = materialize(tags.select("tag").distinct()).join(
                existing, "tag", "left_anti"
            )
            new_entries = build_dictionary(new_tags, first_id=existing.count())
            self.entries.upsert(
                load_id, new_entries.withColumn("first_load", F.lit(load_date))
            )


def diff_mappings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn the ``old`` tag mapping into ``new``."""
    action = F.when(F.isnull("old_canonical"), "insert").when(
        F.isnull("new_canonical"), "delete"
    )
    return (
        old.withColumnRenamed("canonical_tag", "old_canonical")
        .join(new.withColumnRenamed("canonical_tag", "new_canonical"), "tag", "full")
        .where(~F.col("old_canonical").eqNullSafe(F.col("new_canonical")))
        .select(
            "tag",
            action.otherwise("update").alias("action"),
            "old_canonical",
            "new_canonical",
        )
    )


class MappingStore:
    """The published tag mapping. Releases are stored as deltas, with null tombstones for deletes."""

    def __init__(self, spark: SparkSession, folder: str):
        reducer = latest(["tag"], ["canonical_tag"])
        self._entries = UpsertTable(spark, folder, TAG_MAPPING.schema, reducer)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current mapping, or the snapshot preceding release ``before``."""
        return self._entries.read(before).where(F.isnotnull("canonical_tag"))

    def publish(self, release: int, mapping: DataFrame) -> DataFrame:
        """Publish ``mapping`` and return its diff against the previous release."""
        previous = self.read(before=release)
        changes = diff_mappings(previous, mapping)
        self._entries.upsert(
            release, changes.withColumnRenamed("new_canonical", "canonical_tag")
        )
        self._entries.compact()
        return diff_mappings(previous, self.read(before=release + 1))
