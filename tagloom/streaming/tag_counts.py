"""Streaming jobs that incrementally update tag counts."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagloom.functions.calendar import (
    SECONDS_PER_DAY,
    event_week,
    is_on_time,
    week_number,
)
from tagloom.operators.cleaning import clean_tags
from tagloom.sources.feeds import TAGS
from tagloom.sources.history import HistoryTable
from tagloom.sources.scratch import materialize_with_metrics
from tagloom.sources.tables import TAG_EVENTS_SCHEMA
from tagloom.sources.upserts import UpsertTable, make_sum_reducer
from tagloom.streaming.job import StatefulJob, UpsertJob


def _reduce_item_tags(rows: DataFrame) -> DataFrame:
    return rows.groupBy("item_id", "tag").agg(
        F.sum("freq").alias("freq"), F.max("last_ts").alias("last_ts")
    )


@dataclass(kw_only=True)
class ItemTagCounts(UpsertJob):
    """Maintain the count and latest timestamp per item and tag from raw tag files.

    Files may arrive in any order. Rejected lines are written to ``quarantine``.
    """

    stop_words: DataFrame

    def table(self) -> UpsertTable:
        schema = "item_id bigint, tag string, freq bigint, last_ts bigint"
        return self._table("item_tags", schema, _reduce_item_tags)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"item_tags": self._applying(self._arriving_lines(self.inbox))}

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = TAGS.sort_out(batch_df)
        self._set_aside(rejected_df, batch_id)
        occurrences_df = clean_tags(valid_df, self.stop_words)
        increments_df = occurrences_df.withColumns(
            {"freq": F.lit(1), "last_ts": F.col("ts")}
        )
        self.table().upsert(batch_id, _reduce_item_tags(increments_df))


@dataclass(kw_only=True)
class WeeklyTagCounts(UpsertJob, StatefulJob):
    """Count occurrences and distinct items per tag and event-time week.

    Events that are not on time are written to ``off_time``, and the rest are deduplicated. The
    deduplication state is stored in ``counted``. Each batch reads only the weeks it covers, which
    are the last two or three if events arrive in ``load_date`` order.
    """

    stop_words: DataFrame

    def table(self) -> UpsertTable:
        return self._table(
            "weekly_counts",
            "week_start date, tag string, n_occurrences bigint, n_items bigint",
            make_sum_reducer(["week_start", "tag"], ["n_occurrences", "n_items"]),
        )

    @cached_property
    def history(self) -> HistoryTable:
        schema = "week_start date, tag string, item_id bigint, occurrence binary"
        week = week_number(F.unix_date("week_start").cast("bigint") * SECONDS_PER_DAY)
        return self._history("counted", schema, week, "tag", "item_id")

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "weekly_counts": self._applying(
                self._arriving_rows(self.inbox, TAG_EVENTS_SCHEMA)
            )
        }

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._set_aside(batch_df.where(~is_on_time()), batch_id, "off_time")
        events_df = self._within_memory(
            batch_df.where(is_on_time()), week_number(F.col("ts")), batch_id
        )
        week = self.history.period
        facts_df, week_bounds = materialize_with_metrics(
            self._facts(events_df), F.min(week), F.max(week)
        )

        # Intersect first so that a small batch can be broadcast, which avoids shuffling history.
        duplicates_df = self.history.earlier(batch_id, *week_bounds).intersect(facts_df)
        self.history.append(batch_id, facts_df.subtract(duplicates_df))
        increments_df = (
            self.history.last_added()
            .groupBy("week_start", "tag")
            .agg(
                F.count("occurrence").alias("n_occurrences"),
                F.count_if(F.isnull("occurrence")).alias("n_items"),
            )
        )
        self.table().upsert(batch_id, increments_df)

    def _facts(self, events_df: DataFrame) -> DataFrame:
        """Emit two rows per term: a hash to count occurrences and a null to count distinct items."""
        event_cols = {
            "event": F.to_json(F.struct("user_id", "tag", "ts")),
            "week_start": event_week(),
        }
        occurrence_hash = F.unhex(F.md5(F.concat_ws("/", "event", "term_pos")))
        hash_or_null = F.explode(F.array(occurrence_hash, F.lit(None))).alias(
            "occurrence"
        )
        terms_df = clean_tags(events_df.withColumns(event_cols), self.stop_words)
        return terms_df.select("week_start", "tag", "item_id", hash_or_null).distinct()
