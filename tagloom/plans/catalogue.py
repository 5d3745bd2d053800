"""Input tables of a data directory and the intermediate results shared by several queries."""

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.hashing import set_fingerprint
from tagloom.jobs.stages import StageRunner
from tagloom.operators.cleaning import clean_tags
from tagloom.operators.merging import merge_by_usage
from tagloom.operators.profiles import WEIGHT_COLUMNS, Profiles, build_profiles
from tagloom.operators.ratings import hash_split, train_and_test, filter_valid_ratings
from tagloom.operators.vocabulary import canonicalize_tags, count_item_tags
from tagloom.sources import files
from tagloom.sources.lines import restore_files
from tagloom.sources.scratch import materialize, new_scratch_path
from tagloom.sources.tables import read_table

# Default cutoff date for queries that compare an earlier snapshot with a later one.
CUTOFF = date(2024, 7, 1)


@dataclass
class Catalogue:
    """The inputs of one query run. Intermediate results are computed lazily and reused."""

    spark: SparkSession
    data_dir: str
    output_dir: str | None = None
    loaded_before: date | None = None

    def as_of(self, cutoff_date: date) -> "Catalogue":
        """Return a copy of the catalogue limited to events loaded before ``cutoff_date``."""
        return replace(self, loaded_before=cutoff_date)

    def table(self, name: str) -> DataFrame:
        """Read an input table, applying the ``loaded_before`` filter if it has a ``load_date``."""
        df = read_table(self.spark, self.data_dir, name)
        if self.loaded_before and "load_date" in df.columns:
            return df.where(F.col("load_date") < self.loaded_before)
        return df

    def raw_files(self, archive: str) -> str:
        """Restore a line archive as text files and return their directory.

        If ``output_dir`` is set, this runs as a stage there, so a rerun reuses the same files.
        """
        lines = self.table(archive)
        if not self.output_dir:
            return restore_files(lines, new_scratch_path(self.spark, archive))
        restore = partial(restore_files, lines, mode="overwrite")
        fingerprint = lines.agg(set_fingerprint(*lines.columns)).first()[0]
        return (
            StageRunner(self.spark, self.output_dir)
            .run(f"raw/{archive}", fingerprint, restore)
            .folder
        )

    def output(self, *path_parts: str) -> str:
        """Return the run's output directory, or a path inside it."""
        self.output_dir = self.output_dir or new_scratch_path(self.spark, "output")
        return files.join(self.output_dir, *path_parts)

    @cached_property
    def occurrences(self) -> DataFrame:
        """The cleaned terms of all tag events."""
        return clean_tags(self.table("tag_events"), self.table("stop_words"))

    @cached_property
    def item_tags(self) -> DataFrame:
        """The materialized item-by-tag counts, before tag merging."""
        return materialize(count_item_tags(self.occurrences))

    @cached_property
    def mapping(self) -> DataFrame:
        """The mapping from each merged tag to its canonical tag."""
        return merge_by_usage(self.item_tags)

    @cached_property
    def merged_item_tags(self) -> DataFrame:
        """The materialized item-by-tag counts, after tag merging."""
        return materialize(
            canonicalize_tags(self.item_tags, self.mapping).drop("n_replaced")
        )

    @cached_property
    def ratings(self) -> DataFrame:
        """The valid ratings."""
        return filter_valid_ratings(self.table("ratings"))

    @cached_property
    def train_and_test(self) -> tuple[DataFrame, DataFrame]:
        """The hash-based train/test split, materialized so that each row is hashed only once."""
        split_ratings = hash_split(self.ratings).select(
            "user_id", "item_id", "rating", "split"
        )
        return train_and_test(materialize(split_ratings))

    @cached_property
    def profiles(self) -> Profiles:
        """Each user's tag weights, before tag merging. Not materialized."""
        return build_profiles(self.ratings, self.item_tags)

    @cached_property
    def weights(self) -> DataFrame:
        """The profile weights, unpacked to one row per user and tag."""
        return self.profiles.unpacked(*WEIGHT_COLUMNS)
