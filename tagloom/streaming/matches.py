"""Streaming interval join between tags and ratings."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagloom.functions.calendar import is_on_time, week_number
from tagloom.operators.ratings import filter_valid_ratings
from tagloom.operators.skew import lookup, repeat_rows, tiled_join
from tagloom.sources.history import HistoryTable
from tagloom.sources.scratch import materialize, materialize_with_metrics
from tagloom.sources.tables import RATINGS_SCHEMA, TAG_EVENTS_SCHEMA
from tagloom.sources.upserts import UpsertTable, make_append_reducer
from tagloom.streaming.job import StatefulJob

_JOIN_KEYS = ["user_id", "item_id"]
_EVENTS_SCHEMA = (
    "user_id bigint, item_id bigint, tag string, rating double, ts bigint, count bigint"
)
_MATCHES_SCHEMA = "user_id bigint, item_id bigint, tag string, tag_ts bigint, rating double, rating_ts bigint"


@dataclass(kw_only=True)
class TagRatingMatches(StatefulJob):
    """Append every tag-rating pair with the same user and item at most ``max_gap`` seconds apart.

    Only on-time rows are joined. Either stream may run arbitrarily far ahead of the other: rows
    are buffered in ``events``, and each batch reads only the time range it needs. ``keep_weeks``
    must also cover the lag between the two streams.
    """

    tags_inbox: str
    ratings_inbox: str
    max_gap: int = 3600

    def table(self) -> UpsertTable:
        return self._table("matches", _MATCHES_SCHEMA, make_append_reducer())

    @cached_property
    def history(self) -> HistoryTable:
        return self._history(
            "events", _EVENTS_SCHEMA, week_number(F.col("ts")), "ts", *_JOIN_KEYS
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        tags_df = self._arriving_rows(self.tags_inbox, TAG_EVENTS_SCHEMA)
        tags_df = tags_df.dropna(subset=[*_JOIN_KEYS, "tag"])
        ratings_df = filter_valid_ratings(
            self._arriving_rows(self.ratings_inbox, RATINGS_SCHEMA)
        )
        events_df = tags_df.unionByName(ratings_df, allowMissingColumns=True).where(
            is_on_time()
        )
        return {"matches": self._applying(events_df)}

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self._within_memory(
            batch_df, week_number(F.col("ts") - self.max_gap), batch_id
        )
        counts_df = batch_df.groupBy(*_JOIN_KEYS, "tag", "rating", "ts").count()
        ts_bounds = F.min("ts") - self.max_gap, F.max("ts") + self.max_gap
        new_df, (min_ts, max_ts, *week_bounds) = materialize_with_metrics(
            counts_df, *ts_bounds, *map(week_number, ts_bounds)
        )
        self.history.append(batch_id, new_df)

        in_range_df = self.history.earlier(batch_id, *week_bounds).where(
            F.col("ts").between(min_ts, max_ts)
        )
        old_df = lookup(
            in_range_df, new_df.select(*_JOIN_KEYS).distinct(), _JOIN_KEYS, "left_semi"
        )
        new_df = new_df.withColumn("is_new", F.lit(True))
        old_df = old_df.withColumn("is_new", F.lit(False))
        self.table().upsert(
            batch_id, self._new_matches(materialize(new_df.unionByName(old_df)))
        )

    def _new_matches(self, events_df: DataFrame) -> DataFrame:
        """Join on user, item and time bucket, exploding each tag to the one or two buckets in range."""
        max_gap = self.max_gap
        bucket_width = 2 * self.max_gap + 1

        def build_join_side(value_col: str, tolerance: int) -> DataFrame:
            first_bucket, last_bucket = (
                F.floor((F.col("ts") + offset) / bucket_width)
                for offset in (-tolerance, tolerance)
            )
            bucket = F.explode(F.sequence(first_bucket, last_bucket))
            bucketed_df = events_df.where(F.isnotnull(value_col)).withColumn(
                "slot", bucket
            )
            prefixed_cols = [
                F.col(name).alias(f"{value_col}_{name}")
                for name in ("ts", "count", "is_new")
            ]
            row_key = F.struct(value_col, "ts").alias(f"{value_col}_row")
            return bucketed_df.select(
                F.struct(*_JOIN_KEYS, "slot").alias("place"),
                value_col,
                row_key,
                *prefixed_cols,
            )

        matches_df = materialize(
            tiled_join(
                build_join_side("tag", max_gap),
                build_join_side("rating", 0),
                "place",
                ("tag_row", "rating_row"),
            )
            .where(F.col("tag_is_new") | F.col("rating_is_new"))
            .where(F.abs(F.col("tag_ts") - F.col("rating_ts")) <= max_gap)
            .withColumn("n_copies", F.col("tag_count") * F.col("rating_count"))
            .select("place.*", "tag", "tag_ts", "rating", "rating_ts", "n_copies")
        )
        return repeat_rows(matches_df, "n_copies", "copy")
