"""Content-based rating prediction from tags, which also covers cold-start items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.profile_sums import match_profiles
from tagloom.operators.baselines import fit_biases
from tagloom.operators.bundles import UserBundles
from tagloom.operators.profiles import compute_hot_user_weights
from tagloom.operators.ratings import RatingRows
from tagloom.operators.skew import lookup, tiled_join, with_group_totals
from tagloom.sources.scratch import materialize

PAIR_KEYS = ["user_id", "item_id"]


def _with_tag_match(
    pairs: DataFrame, train: DataFrame, item_tags: DataFrame
) -> DataFrame:
    """Add match statistics over the ``n_tags`` tags shared by each item and user profile.

    ``weight`` and ``exposure`` are the profile's values, multiplied by the item's ``freq`` and
    summed. A non-hot user's items are sent to the task that aggregates the profile, which avoids
    shuffling the weights.
    """
    item_tags = item_tags.select("item_id", "tag", "freq")
    combined = train.select(*PAIR_KEYS, "rating").unionByName(
        pairs[PAIR_KEYS].dropna(), allowMissingColumns=True
    )
    bundles = UserBundles(combined, item_tags)
    aggregate_exprs = "0L n_tags", "0D weight", "0D exposure"
    schema = bundles.votes.selectExpr(*PAIR_KEYS, *aggregate_exprs).schema
    matches = bundles.by_hash().mapInArrow(match_profiles, schema)
    if hot_users := bundles.hot_users:
        matches = matches.union(
            _join_hot_user_matches(
                hot_users.hot(pairs), hot_users.hot(train), item_tags
            )
        )
    return lookup(pairs, materialize(matches), PAIR_KEYS, "left").fillna(0, "n_tags")


def _join_hot_user_matches(
    pairs: DataFrame, train: DataFrame, item_tags: DataFrame
) -> DataFrame:
    """Compute match statistics with joins for users who have too much data for one task."""
    profiles = compute_hot_user_weights(train, item_tags)
    distinct_pairs = materialize(pairs.select(*PAIR_KEYS).distinct())
    pair_tags = materialize(
        tiled_join(distinct_pairs, item_tags, "item_id", ("user_id", "tag"))
    )
    return (
        lookup(pair_tags, profiles, ["user_id", "tag"])
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").alias("n_tags"),
            F.sum(F.col("freq") * F.col("weight")).alias("weight"),
            F.sum(F.col("freq") * F.col("exposure")).alias("exposure"),
        )
    )


def predict_from_profiles(
    train: DataFrame, test: DataFrame, item_tags: DataFrame
) -> DataFrame:
    """Predict the mean of the user's ratings, each weighted by the tags shared with the item.

    Every test row is kept; ``prediction`` is null where ``n_tags`` is 0.
    """
    matched = _with_tag_match(test, train, item_tags)
    prediction = F.col("weight") / F.col("exposure")
    return matched.withColumn("prediction", prediction).drop("weight", "exposure")


def predict_new_items(
    train: DataFrame,
    pairs: DataFrame,
    item_tags: DataFrame,
    bias_damping: float = 3.0,
    preference_damping: float = 0.5,
) -> DataFrame:
    """Add a ``prediction`` to user-item pairs, representing each item only by its tags.

    The prediction is the sum of the global mean, the user bias (``generosity``), the item bias
    (``quality``) inferred from items with the same tags, and the user's tag preference: their
    residual on such items after the first three terms. A term with no supporting data is zero.
    """
    # Average repeated ratings of an item so that they do not carry extra weight.
    ratings = materialize(
        train.groupBy(*PAIR_KEYS).agg(F.avg("rating").alias("rating"))
    )
    biases = fit_biases(ratings, bias_damping, sweeps=2)
    user_biases = biases.users.select("user_id", F.col("bias").alias("generosity"))
    item_biases = biases.items.select("item_id", F.col("bias").alias("quality"))
    features = materialize(_normalize_features(item_tags))

    residual = F.col("rating") - biases.mean - F.col("generosity") - F.col("quality")
    residuals = (
        RatingRows(ratings)
        .join(user_biases, item_biases)
        .withColumn("rating", residual)
    )
    matched = _with_tag_match(
        pairs, materialize(residuals.select(*ratings.columns)), features
    )

    preference = F.col("weight") / (F.col("exposure") + preference_damping)
    terms = [
        F.coalesce(term, F.lit(0.0)) for term in ("generosity", "quality", preference)
    ]
    return (
        RatingRows(materialize(matched)).join(
            user_biases, _propagate_quality(item_biases, features, bias_damping), "left"
        )
        # Round away summation-order error so that identical tags give identical predictions.
        .select(
            *pairs.columns,
            F.round(sum(terms, F.lit(biases.mean)), 9).alias("prediction"),
        )
    )


def _normalize_features(item_tags: DataFrame) -> DataFrame:
    """Replace ``freq`` with its square root, L2-normalized per item."""
    with_totals = with_group_totals(item_tags, "item_id", F.sum("freq").alias("total"))
    return with_totals.select(
        "item_id", "tag", F.sqrt(F.col("freq") / F.col("total")).alias("freq")
    )


def _propagate_quality(
    item_biases: DataFrame, features: DataFrame, damping: float
) -> DataFrame:
    """Propagate item bias (``quality``) from rated items to tags, then to all tagged items."""
    weighted_sum = F.sum(F.col("freq") * F.col("quality"))
    total_weight = F.sum("freq")
    tag_biases = (
        lookup(features, item_biases, ["item_id"])
        .groupBy("tag")
        .agg((weighted_sum / (total_weight + damping)).alias("quality"))
    )
    with_tag_biases = lookup(features, materialize(tag_biases), ["tag"], "left")
    return materialize(
        with_tag_biases.groupBy("item_id").agg(
            (weighted_sum / total_weight).alias("quality")
        )
    )
