"""Topic modelling by non-negative matrix factorisation of the item-by-tag counts.

Counts are treated as confidence that a tag applies (Hu, Koren and Volinsky, 2008). With only a
few tags per item this gives more coherent topics than latent Dirichlet allocation, and no task
has to hold the whole vocabulary in memory.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.hashing import DEFAULT_SEED
from tagloom.functions.least_squares import Objective
from tagloom.operators.alternation import SparseMatrix
from tagloom.operators.dictionary import build_dictionary
from tagloom.operators.ranking import top_k_per_group
from tagloom.operators.skew import lookup
from tagloom.sources.scratch import materialize


@dataclass(frozen=True)
class TopicModel:
    """The top tags of each topic (``tags``) and the topic distribution of each item (``items``)."""

    tags: DataFrame
    items: DataFrame


def fit_topics(
    item_tags: DataFrame,
    n_topics: int = 12,
    n_leading_tags: int = 10,
    confidence: float = 5.0,
    reg_param: float = 0.05,
    iterations: int = 10,
    seed: int = DEFAULT_SEED,
) -> TopicModel:
    """Fit ``n_topics`` topics and represent every tagged item as a mixture of them.

    Each topic's tag weights sum to 1 over the vocabulary, and each item's topic shares sum to 1.
    An item that no topic explains gets a uniform distribution.
    """
    dictionary = materialize(build_dictionary(item_tags))
    # Log-scale the counts so that a heavily tagged item does not become its own topic.
    weight = confidence * (1 + F.log("freq"))
    entries = lookup(item_tags, dictionary, ["tag"])
    entries = entries.select("item_id", "tag_id", F.lit(1), weight, 1 + weight)
    objective = Objective(n_topics, (reg_param,), seed, nonnegative=True)
    with SparseMatrix(
        entries.toDF("row", "column", "n", "weight", "target")
    ).in_blocks() as matrix:
        item_factors, tag_factors = matrix.fit(objective, iterations, implicit=True)

    loadings = F.posexplode(F.col("vector").cast("array<double>")).alias(
        "topic", "loading"
    )
    decoded_factors = tag_factors.withColumnRenamed("id", "tag_id").join(
        dictionary, "tag_id"
    )
    tag_loadings = materialize(decoded_factors.select("tag", loadings))
    # Safe to broadcast: one row per topic.
    topic_totals = F.broadcast(
        tag_loadings.groupBy("topic").agg(F.sum("loading").alias("mass"))
    )
    positive_loadings = tag_loadings.where(F.col("loading") > 0)
    top_tags = (
        top_k_per_group(
            positive_loadings, ["topic"], [F.desc("loading"), "tag"], n_leading_tags
        )
        .join(topic_totals, "topic")
        .select(
            "topic", "pos", "tag", (F.col("loading") / F.col("mass")).alias("weight")
        )
    )

    contribution = F.col("loading") * F.col("mass")
    share = F.try_divide(
        contribution, F.sum(contribution).over(Window.partitionBy("item_id"))
    )
    item_topics = (
        item_factors.select(F.col("id").alias("item_id"), loadings)
        .join(topic_totals, "topic")
        .select(
            "item_id", "topic", F.coalesce(share, F.lit(1 / n_topics)).alias("share")
        )
    )
    return TopicModel(top_tags, item_topics)
