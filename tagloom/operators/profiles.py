"""User interest profiles: tags weighted by each user's ratings of the tagged items.

``ratings`` must be valid ratings. ``weights`` is a ``user_tag_weights`` result or a ``Profiles``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.profile_sums import explain_profiles, list_weights, sum_profiles
from tagloom.functions.scores import round_score
from tagloom.operators.bundles import UserBundles
from tagloom.operators.ranking import (
    first_per_group,
    add_group_row_numbers,
    add_row_numbers,
    top_k_per_group,
)
from tagloom.operators.ratings import aggregate_user_item_ratings
from tagloom.operators.skew import (
    HotKeys,
    KeySet,
    fits_broadcast,
    lookup,
    repeat_rows,
    tiled_join,
    with_group_totals,
)
from tagloom.parcels import sum_materialized
from tagloom.sources.scratch import materialize
from tagloom.sources.tables import empty_table
from tagloom.tuning import repartition_without_coalescing

WEIGHT_COLUMNS = ("user_id", "tag", "weight")
CLOUD_SIZE = 200
PAGE_SIZE = 256

_ITEM_TAG_OVERHEAD_BYTES = 48

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Profiles:
    """Each user's tag weights, either as flat ``rows`` or ``packed`` in one ``user_id, entries`` row.

    Per-user operations on packed profiles need no shuffle.
    """

    rows: DataFrame | None
    packed: DataFrame | None = None

    @staticmethod
    def of(weights: "DataFrame | Profiles") -> "Profiles":
        """Wrap a DataFrame of weights, or return an existing ``Profiles`` unchanged."""
        return weights if isinstance(weights, Profiles) else Profiles(weights)

    def each(self, transform_rows: Transform, transform_packed: Transform) -> DataFrame:
        """Apply the matching transform to the flat and packed parts and union the results."""
        parts = (transform_rows, self.rows), (transform_packed, self.packed)
        results = [transform(df) for transform, df in parts if df is not None]
        return reduce(DataFrame.unionByName, results)

    def unpacked(self, *columns: str) -> DataFrame:
        """Return one row per user and tag, with the given columns (all by default)."""
        selected = columns or ["*"]
        return self.each(
            lambda df: df.select(*selected),
            lambda df: _explode_entries(df).select(*selected),
        )

    def with_stored_rows(self, *extra_columns: str) -> "Profiles":
        """Return the profiles with ``rows`` materialized, for steps that read them more than once."""
        if self.rows is None:
            return self
        return replace(
            self, rows=materialize(self.rows.select(*WEIGHT_COLUMNS, *extra_columns))
        )


def _explode_entries(packed: DataFrame) -> DataFrame:
    return packed.select("*", F.inline_outer("entries")).drop("entries")


def rated_item_tags(ratings: DataFrame, item_tags: DataFrame) -> DataFrame:
    """Return one row per user, rated item and tag of that item, with its ``contribution``."""
    item_tags = item_tags.select("item_id", "tag", "freq")
    if _is_small(item_tags):
        return reduce(
            DataFrame.unionByName, _broadcast_contributions(ratings, item_tags)
        )
    return _tiled_contributions(ratings, item_tags)


def user_tag_weights(ratings: DataFrame, item_tags: DataFrame) -> DataFrame:
    """Compute ``weight`` per user and tag: the sum of rating times ``freq`` over the user's ratings.

    Weights are not centered or normalized. ``exposure`` is the same sum without the rating factor,
    and ``n_ratings`` and ``n_items`` count the contributing ratings and items.
    """
    return build_profiles(ratings, item_tags).unpacked()


def build_profiles(
    ratings: DataFrame, item_tags: DataFrame, tag_attributes: Sequence[str] = ()
) -> Profiles:
    """Compute ``user_tag_weights`` as ``Profiles``, carrying over the ``tag_attributes`` columns.

    ``tag_attributes`` must be columns of ``item_tags`` that depend only on the tag.

    A non-hot user's contributions are computed and summed in a single task. To allow this, a small
    catalog is broadcast; otherwise each user bundle receives one copy of the items its users rated.
    """
    item_tags = item_tags.select("item_id", "tag", "freq", *tag_attributes)
    if _is_small(item_tags):
        parts = [
            _sum_contributions(part, tag_attributes)
            for part in _broadcast_contributions(ratings, item_tags)
        ]
        return Profiles(reduce(DataFrame.union, parts))
    bundles = UserBundles(ratings, item_tags)
    entry_template = _sum_contributions(
        _with_contribution(
            aggregate_user_item_ratings(ratings).join(item_tags, "item_id")
        ),
        tag_attributes,
    )
    schema = f"user_id bigint, entries array<{entry_template.drop('user_id').schema.simpleString()}>"
    packed = bundles.by_hash().mapInArrow(sum_profiles, schema)
    if not bundles.hot_users:
        return Profiles(None, packed)
    # Coalesce hot users to the same partition count as the rest to avoid writing tiny files.
    hot_weights = compute_hot_user_weights(
        bundles.hot_users.hot(ratings), item_tags, tag_attributes
    )
    return Profiles(hot_weights.coalesce(bundles.count), packed)


def compute_sorted_weights(ratings: DataFrame, item_tags: DataFrame) -> DataFrame:
    """Return ``user_id, tag, weight``, globally sorted by those columns across partitions.

    Users are ordered before their profiles are aggregated, so the weights need no sort.
    """
    schema = "user_id bigint, tag string, weight double"
    item_tags = item_tags.select("item_id", "tag", "freq")
    bundles = UserBundles(ratings, item_tags)
    hot_weights = empty_table(ratings.sparkSession, schema)
    if bundles.hot_users:
        hot_weights = compute_hot_user_weights(
            bundles.hot_users.hot(ratings), item_tags
        )
        hot_weights = materialize(
            hot_weights.selectExpr("user_id", "tag", "double(weight) weight")
        )
    return bundles.by_range(hot_weights).mapInArrow(list_weights, schema)


def compute_hot_user_weights(
    ratings: DataFrame, item_tags: DataFrame, tag_attributes: Sequence[str] = ()
) -> DataFrame:
    """Compute ``user_tag_weights`` for users too large for one task, partitioning them by item."""
    return _sum_contributions(
        _hot_user_contributions(ratings, item_tags), tag_attributes
    )


def _sum_contributions(
    contributions: DataFrame, tag_attributes: Sequence[str] = ()
) -> DataFrame:
    return contributions.groupBy("user_id", "tag").agg(
        F.sum("contribution").alias("weight"),
        F.sum(F.col("n_ratings") * F.col("freq")).alias("exposure"),
        F.sum("n_ratings").alias("n_ratings"),
        F.count("*").alias("n_items"),
        *(F.max(attribute).alias(attribute) for attribute in tag_attributes),
    )


def _is_small(item_tags: DataFrame) -> bool:
    return fits_broadcast(item_tags, F.octet_length("tag") + _ITEM_TAG_OVERHEAD_BYTES)


def _with_contribution(joined: DataFrame) -> DataFrame:
    return joined.withColumn("contribution", F.col("rating_sum") * F.col("freq"))


def _broadcast_contributions(
    ratings: DataFrame, item_tags: DataFrame
) -> list[DataFrame]:
    """Compute contributions with a broadcast join, partitioned by user (and item, for hot users)."""
    hot_users = HotKeys.find(ratings, ["user_id"])
    parts = [
        aggregate_user_item_ratings(
            repartition_without_coalescing(hot_users.cold(ratings), "user_id")
        )
    ]
    if hot_users:
        parts.append(
            repartition_without_coalescing(
                aggregate_user_item_ratings(hot_users.hot(ratings)),
                "user_id",
                "item_id",
            )
        )
    return [
        _with_contribution(part.join(F.broadcast(item_tags), "item_id"))
        for part in parts
    ]


def _tiled_contributions(ratings: DataFrame, item_tags: DataFrame) -> DataFrame:
    """Compute contributions with a tiled join, partitioning every user's ratings by item."""
    user_items = materialize(aggregate_user_item_ratings(ratings))
    return _with_contribution(
        tiled_join(user_items, item_tags, "item_id", ("user_id", "tag"))
    )


def _hot_user_contributions(ratings: DataFrame, item_tags: DataFrame) -> DataFrame:
    """Compute tiled contributions for a few users, pruning the catalog to the items they rated."""
    return _tiled_contributions(
        ratings, KeySet(ratings.select("item_id")).holding(item_tags)
    )


def _weight_desc_order() -> list[Column | str]:
    return [F.desc("weight"), "tag"]


def _entries_with_sort_key(
    score_fn: Callable[[Column], Column] = lambda entry: entry["weight"],
) -> Column:
    """Prefix each packed ``entry`` with a key so that entries sort by descending score, then tag."""

    def add_sort_key(entry: Column) -> Column:
        negated_score = F.nanvl(-score_fn(entry), F.lit(None))
        return F.struct(negated_score.alias("falling"), entry.alias("entry"))

    return F.transform("entries", add_sort_key)


def _top_k_entries(packed: DataFrame, keyed_entries: Column, k: int) -> DataFrame:
    """Explode each user's top ``k`` entries into rows, with ``pos`` and ``first_weight``."""
    top = packed.select(
        "user_id",
        F.slice(F.sort_array(keyed_entries), 1, max(k, 1))["entry"].alias("top"),
    )
    top = top.withColumn("first_weight", F.col("top")[0]["weight"])
    exploded = top.select("user_id", "first_weight", F.posexplode_outer("top")).where(
        F.col("pos") < k
    )
    return exploded.select(
        "user_id", "first_weight", (F.col("pos") + 1).alias("pos"), "col.*"
    )


def _total_weight() -> Column:
    return F.aggregate(
        "entries.weight", F.lit(0.0), lambda total, weight: total + weight
    )


def get_top_tag_per_user(weights: DataFrame | Profiles) -> DataFrame:
    """Return each user's highest-weight row, breaking ties by tag in code-point order."""
    top_entry = F.array_min(_entries_with_sort_key())["entry"].alias("strongest")
    return Profiles.of(weights).each(
        lambda df: first_per_group(df, ["user_id"], _weight_desc_order()),
        lambda packed: packed.select("user_id", top_entry).select(
            "user_id", "strongest.*"
        ),
    )


def collect_profiles(weights: DataFrame | Profiles) -> DataFrame:
    """Build one serving record per user, with the ``profile`` by ascending weight and as a map."""
    profiles = Profiles.of(weights).each(
        lambda df: df.groupBy("user_id").agg(
            F.count("*").alias("n_tags"), _collect_profile()
        ),
        _to_full_profiles,
    )
    return profiles.withColumn("weight_by_tag", F.map_from_entries("profile"))


def paginate_profiles(
    weights: DataFrame | Profiles, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate materialized weights as ``user_id, page, n_pages, n_tags, profile``.

    Pages are 1-based, and all but a user's last have ``page_size`` tags. No task holds a very
    large profile in full.
    """
    if page_size < 1:
        raise ValueError(f"a page needs at least one tag, not {page_size}")

    def transform_rows(df: DataFrame) -> DataFrame:
        numbered = add_group_row_numbers(
            df.select(*WEIGHT_COLUMNS), ["user_id"], ["weight", "tag"]
        )
        return numbered.groupBy(
            "user_id",
            F.ceil(F.col("pos") / page_size).alias("page"),
            F.ceil(F.col("group_size") / page_size).alias("n_pages"),
            F.col("group_size").alias("n_tags"),
        ).agg(_collect_profile())

    def transform_packed(packed: DataFrame) -> DataFrame:
        start = ((F.col("page") - 1) * page_size + 1).cast("int")
        return (
            _to_full_profiles(packed)
            .withColumn("n_pages", F.ceil(F.col("n_tags") / page_size))
            .withColumn("page", F.explode_outer(F.sequence(F.lit(1), "n_pages")))
            .withColumn("profile", F.slice("profile", start, page_size))
            .select("user_id", "page", "n_pages", "n_tags", "profile")
        )

    return Profiles.of(weights).each(transform_rows, transform_packed)


def _to_full_profiles(packed: DataFrame) -> DataFrame:
    profile = _sort_by_weight(F.arrays_zip("entries.weight", "entries.tag"))
    return packed.select(
        "user_id", F.size("entries").cast("bigint").alias("n_tags"), profile
    )


def _collect_profile() -> Column:
    """Aggregate a group's (tag, weight) pairs into an array sorted by ascending weight, then tag."""
    return _sort_by_weight(F.collect_list(F.struct("weight", "tag")))


def _sort_by_weight(pairs: Column) -> Column:
    entries = F.transform(
        F.sort_array(pairs), lambda pair: F.struct(pair["tag"], pair["weight"])
    )
    return entries.cast("array<struct<tag:string,weight:double>>").alias("profile")


def sort_partitions_by_user(weights: DataFrame | Profiles) -> DataFrame:
    """Sort materialized weights by user within partitions. Packed profiles are already sorted."""

    def transform_rows(df: DataFrame) -> DataFrame:
        partitioned = df.select(*WEIGHT_COLUMNS).repartitionByRange("user_id", "tag")
        return partitioned.sortWithinPartitions("user_id")

    return Profiles.of(weights).each(
        transform_rows, lambda df: _explode_entries(df).select(*WEIGHT_COLUMNS)
    )


def diff_weights(old: DataFrame, new: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Return ``user_id, tag, old_weight, new_weight`` for added, removed or changed weights.

    Both inputs should be materialized.
    """
    before = old.select("user_id", "tag", F.col("weight").alias("old_weight"))
    after = new.select("user_id", "tag", F.col("weight").alias("new_weight"))
    is_unchanged = (
        F.abs(F.col("new_weight") - F.col("old_weight")) <= tolerance
    ).eqNullSafe(True)
    is_unchanged |= F.col("new_weight").eqNullSafe(F.col("old_weight"))
    combined = before.unionByName(after, allowMissingColumns=True)
    return sum_materialized(
        combined, ["user_id", "tag"], ["old_weight", "new_weight"]
    ).where(~is_unchanged)


def get_user_profile(weights: DataFrame, user_id: int) -> DataFrame:
    """Return one user's full profile, numbered by ascending weight."""
    user_weights = weights.where(F.col("user_id") == user_id).select("tag", "weight")
    return add_row_numbers(user_weights, ["weight", "tag"], "pos").select(
        "pos", "tag", "weight"
    )


def tag_clouds(weights: DataFrame | Profiles, k: int = CLOUD_SIZE) -> DataFrame:
    """Return each user's top ``k`` tags, with ``rel_weight`` relative to the max weight if positive."""
    max_weight = F.first("weight").over(
        Window.partitionBy("user_id").orderBy(*_weight_desc_order())
    )
    rel_weight = F.when(
        F.col("first_weight") > 0, F.col("weight") / F.col("first_weight")
    )
    columns = "user_id", "pos", "tag", "weight", rel_weight.alias("rel_weight")

    def transform_rows(df: DataFrame) -> DataFrame:
        top = top_k_per_group(df, ["user_id"], _weight_desc_order(), k)
        return top.withColumn("first_weight", max_weight).select(*columns)

    def transform_packed(packed: DataFrame) -> DataFrame:
        return _top_k_entries(packed, _entries_with_sort_key(), k).select(*columns)

    return Profiles.of(weights).each(transform_rows, transform_packed)


def normalize_profiles(weights: DataFrame | Profiles) -> DataFrame:
    """Express each weight as ``exposure`` times ``mean_rating``, and as a ``share`` of the profile."""
    columns = [*WEIGHT_COLUMNS, "exposure", "total_weight"]
    total = F.sum("weight")
    with_totals = Profiles.of(weights).each(
        lambda df: with_group_totals(df, "user_id", total.alias("total_weight"))[
            columns
        ],
        lambda packed: _explode_entries(
            packed.withColumn("total_weight", _total_weight())
        )[columns],
    )
    return with_totals.select(
        "user_id",
        "tag",
        "exposure",
        (F.col("weight") / F.col("exposure")).alias("mean_rating"),
        F.try_divide("weight", "total_weight").alias("share"),
    )


def explain_top_tags(ratings: DataFrame, item_tags: DataFrame) -> DataFrame:
    """Return the rated items that contribute to each user's top tag, with their contributions.

    Non-hot users need no join, because the task that aggregates a profile already has these rows.
    """
    columns = ["user_id", "item_id", "tag", "freq", "n_ratings", "contribution"]
    item_tags = item_tags.select("item_id", "tag", "freq")
    bundles = UserBundles(ratings, item_tags)
    schema = _with_contribution(
        aggregate_user_item_ratings(bundles.votes).join(item_tags, "item_id")
    )[columns].schema
    explained = bundles.by_hash().mapInArrow(explain_profiles, schema)
    if not bundles.hot_users:
        return explained
    hot_contributions = _hot_user_contributions(
        bundles.hot_users.hot(ratings), item_tags
    )
    top_tags = materialize(
        get_top_tag_per_user(_sum_contributions(hot_contributions)).selectExpr(
            "user_id", "tag strongest"
        )
    )
    hot_contributions = bundles.hot_users.lookup(hot_contributions, top_tags).where(
        "tag = strongest"
    )
    return explained.unionByName(hot_contributions[columns])


def rank_distinctive_tags(
    ratings: DataFrame, item_tags: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's top ``k`` tags by weight times inverse user frequency.

    The profiles are built twice, the second time from a catalog enriched with each tag's
    ``n_users``. This shuffles far less data than joining every weight to its tag's count.
    """
    weights = user_tag_weights(ratings, item_tags)
    counts = weights.groupBy("tag").agg(F.count("*").alias("n_users"))
    counts = counts.withColumn(
        "all_users", weights.agg(F.count_distinct("user_id")).scalar()
    )
    counts = materialize(counts)
    total_users = counts.agg(F.max("all_users")).first()[0] or 0
    enriched_tags = materialize(lookup(item_tags, counts.drop("all_users"), ["tag"]))

    def tf_idf(entry: Column | DataFrame) -> Column:
        return entry["weight"] * F.log(total_users / entry["n_users"])

    def rounded_tf_idf(entry: Column | DataFrame) -> Column:
        return round_score(tf_idf(entry), decimals=6)

    def with_score(top: DataFrame) -> DataFrame:
        return top.select(
            "user_id", "pos", "tag", "n_users", tf_idf(top).alias("score")
        )

    return build_profiles(ratings, enriched_tags, ["n_users"]).each(
        lambda df: with_score(
            top_k_per_group(df, ["user_id"], [rounded_tf_idf(df).desc(), "tag"], k)
        ),
        lambda packed: with_score(
            _top_k_entries(packed, _entries_with_sort_key(rounded_tf_idf), k)
        ),
    )


def tag_audiences(weights: DataFrame, k: int = 20) -> DataFrame:
    """Return each tag's top ``k`` users by weight, with its total audience size as ``n_users``."""
    return (
        top_k_per_group(weights, ["tag"], [F.desc("weight"), "user_id"], k)
        .join(weights.groupBy("tag").agg(F.count("*").alias("n_users")), "tag")
        .select("tag", "pos", "user_id", "weight", "n_users")
    )


def compare_profiles(
    before: DataFrame | Profiles, after: DataFrame | Profiles
) -> DataFrame:
    """Compare each user's tag count and top tag between two versions of the weights."""

    def summarize(weights: DataFrame | Profiles, version: str) -> DataFrame:
        columns = "user_id", f"n_tags_{version}", f"top_{version}", "total_weight"
        aggregates = (
            F.count("*"),
            F.min(F.struct(-F.col("weight"), "tag"))["tag"],
            F.sum("weight"),
        )
        n_tags = F.size("entries").cast("bigint")
        top_tag = F.array_min(_entries_with_sort_key())["entry"]["tag"]
        return Profiles.of(weights).each(
            lambda df: df.groupBy("user_id").agg(*aggregates).toDF(*columns),
            lambda packed: packed.select(
                "user_id", n_tags, top_tag, _total_weight()
            ).toDF(*columns),
        )

    joined = summarize(before, "before").join(
        summarize(after, "after").drop("total_weight"), "user_id"
    )
    return joined.select(
        "user_id",
        "n_tags_before",
        "n_tags_after",
        "top_before",
        "top_after",
        "total_weight",
    )


def recommend_by_top_tag(
    ratings: DataFrame, item_tags: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend to each user the ``k`` unrated items on which their top tag is most frequent.

    If a user rated ``n`` of a tag's items, only its top ``k + n`` items are candidates, which avoids
    joining users to a popular tag's full item list. The anti-join needs only those ``n`` items.
    """
    rated = materialize(
        explain_top_tags(ratings, item_tags)["user_id", "item_id", "tag"]
    )
    candidate_limits = materialize(
        rated.groupBy("user_id", "tag").agg((F.count("*") + k).alias("depth"))
    )
    ranked = add_group_row_numbers(item_tags, ["tag"], [F.desc("freq"), "item_id"])
    ranked = ranked.select("tag", F.col("pos").alias("place"), "item_id", "freq")
    candidates = lookup(
        repeat_rows(candidate_limits, "depth", "place"), ranked, ["tag", "place"]
    )
    unrated = candidates.join(rated, ["user_id", "item_id"], "left_anti")
    top = top_k_per_group(unrated, ["user_id"], ["place"], k)
    return top.select("user_id", "pos", "item_id", "tag", "freq")
