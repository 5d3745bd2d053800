"""Streaming jobs that incrementally update tables from ratings, which may arrive in any order.

Each micro-batch is aggregated with the batch operators and upserted. Invalid rows are written to
``quarantine``.
"""

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagloom.functions.scores import squared_error
from tagloom.operators.factorization import FactorModel
from tagloom.operators.profiles import user_tag_weights
from tagloom.operators.ratings import (
    RatingRows,
    current_ratings,
    is_valid_rating,
    filter_valid_ratings,
)
from tagloom.sources.tables import RATINGS_SCHEMA
from tagloom.sources.upserts import UpsertTable, make_sum_reducer
from tagloom.streaming.job import UpsertJob


class _RatingJob(UpsertJob):
    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "ratings": self._applying(self._arriving_rows(self.inbox, RATINGS_SCHEMA))
        }

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._set_aside(batch_df.where(~is_valid_rating()), batch_id)
        self.table().upsert(batch_id, self._changes(filter_valid_ratings(batch_df)))

    @abstractmethod
    def _changes(self, ratings_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for a batch of valid ratings."""


class CurrentRatings(_RatingJob):
    """Maintain the latest rating per user and item. Late data never overwrites a newer rating."""

    def table(self) -> UpsertTable:
        return self._table("current", RATINGS_SCHEMA, current_ratings)

    def _changes(self, ratings_df: DataFrame) -> DataFrame:
        return current_ratings(ratings_df)


@dataclass(kw_only=True)
class UserTagWeights(_RatingJob):
    """Maintain each user's tag weights, using static item tag counts."""

    item_tags: DataFrame

    def table(self) -> UpsertTable:
        return self._table(
            "weights",
            "user_id bigint, tag string, weight double, n_ratings bigint",
            make_sum_reducer(["user_id", "tag"], ["weight", "n_ratings"]),
        )

    def _changes(self, ratings_df: DataFrame) -> DataFrame:
        return user_tag_weights(ratings_df, self.item_tags)


@dataclass(kw_only=True)
class PredictionError(_RatingJob):
    """Track a fixed model's coverage and error per load date, to show when it needs retraining."""

    model: FactorModel

    def table(self) -> UpsertTable:
        return self._table(
            "daily_errors",
            "load_date date, n_rows bigint, n_scored bigint, baseline_sse double, sse double",
            make_sum_reducer(
                ["load_date"], ["n_rows", "n_scored", "baseline_sse", "sse"]
            ),
        )

    def result(self) -> DataFrame:
        totals_df = self.table().read()
        return totals_df.select(
            "load_date",
            "n_rows",
            "n_scored",
            F.sqrt(F.try_divide("baseline_sse", "n_scored")).alias("baseline_rmse"),
            F.sqrt(F.try_divide("sse", "n_scored")).alias("rmse"),
        )

    def _changes(self, ratings_df: DataFrame) -> DataFrame:
        predictions_df = self.model.predict(RatingRows(ratings_df), keep_unknown=True)
        return predictions_df.groupBy("load_date").agg(
            F.count("*").alias("n_rows"),
            F.count("prediction").alias("n_scored"),
            F.sum(squared_error("baseline")).alias("baseline_sse"),
            F.sum(squared_error()).alias("sse"),
        )
