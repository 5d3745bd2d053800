"""Queries that join tags with ratings to build user profiles and per-tag audience statistics."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators import profiles, tag_statistics
from tagloom.operators.profiles import PAGE_SIZE, WEIGHT_COLUMNS
from tagloom.operators.tastes import TasteSpace
from tagloom.plans.catalogue import Catalogue
from tagloom.sources.scratch import materialize, prompt_cleanup, write_table


def rated_item_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated item's contribution to the user's weight for each of its tags."""
    data = Catalogue(spark, data_dir)
    contributions = profiles.rated_item_tags(data.ratings, data.item_tags)
    return contributions.select("user_id", "item_id", "tag", "contribution")


def user_tag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``sum(rating * freq)`` per user and unmerged tag."""
    return Catalogue(spark, data_dir).weights


def merged_user_tag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user weights per canonical tag by running the full pipeline on the typed tables."""
    data = Catalogue(spark, data_dir)
    return profiles.user_tag_weights(data.ratings, data.merged_item_tags).select(
        *WEIGHT_COLUMNS
    )


def merge_effect_on_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's profile size and top tag before and after tag merging."""
    data = Catalogue(spark, data_dir)
    merged_profiles = profiles.build_profiles(data.ratings, data.merged_item_tags)
    return profiles.compare_profiles(data.profiles, merged_profiles)


def user_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per user with all their tags. The written table also stores them as a map."""
    data = Catalogue(spark, data_dir, output_dir)
    stored = write_table(
        profiles.collect_profiles(data.profiles), data.output("profiles")
    )
    return stored.drop("weight_by_tag")


def user_profile_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write each user's profile in pages of ``page_size`` tags (default 256) to bound row size."""
    data = Catalogue(spark, data_dir, output_dir)
    pages = profiles.paginate_profiles(data.profiles.with_stored_rows(), page_size)
    return write_table(pages, data.output("pages"))


def user_profile_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    user_id: int = 593,
) -> DataFrame:
    """Look up one user's profile in weights written sorted by user to enable data skipping."""
    data = Catalogue(spark, data_dir, output_dir)
    sorted_weights = profiles.sort_partitions_by_user(data.profiles.with_stored_rows())
    return profiles.get_user_profile(
        write_table(sorted_weights, data.output("weights")), user_id
    )


def tag_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 200 tags for a word cloud, scaled by their maximum weight."""
    return profiles.tag_clouds(Catalogue(spark, data_dir).profiles)


def normalized_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize profiles for comparison across users, separating exposure from mean rating."""
    data = Catalogue(spark, data_dir)
    return profiles.normalize_profiles(data.profiles.with_stored_rows("exposure"))


def profile_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated items that contribute to the weight of each user's top tag."""
    data = Catalogue(spark, data_dir)
    return profiles.explain_top_tags(data.ratings, data.item_tags)


def distinctive_user_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten tags by TF-IDF, which down-weights tags common to most users."""
    data = Catalogue(spark, data_dir)
    return profiles.rank_distinctive_tags(data.ratings, data.item_tags)


def top_tag_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated items per user, ranked by the frequency of the user's top tag."""
    data = Catalogue(spark, data_dir)
    return profiles.recommend_by_top_tag(data.ratings, data.item_tags)


def similar_users_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's five approximate nearest neighbours, with exact cosine similarities."""
    return TasteSpace(_materialize_weights(spark, data_dir)).similar_users()


def user_taste_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster users into eight segments and write the centroids' tag weights as a table."""
    data = Catalogue(spark, data_dir, output_dir)
    segmentation = TasteSpace(materialize(data.weights)).segments()
    write_table(segmentation.centres, data.output("centres"))
    return segmentation.members


def tag_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's top 20 users by weight, along with its total user count."""
    weights = Catalogue(spark, data_dir).profiles.with_stored_rows()
    return profiles.tag_audiences(weights.unpacked(*WEIGHT_COLUMNS))


def tag_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median rating of the items with each tag."""
    data = Catalogue(spark, data_dir)
    return tag_statistics.rating_summary(data.ratings, data.item_tags)


def approx_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated an item with each tag."""
    data = Catalogue(spark, data_dir)
    return tag_statistics.approximate_reach(data.ratings, data.item_tags)


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tag's p50, p90 and p99 user weight, as thresholds for strong interest."""
    return tag_statistics.weight_quantiles(user_tag_weights(spark, data_dir))


def _materialize_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    with prompt_cleanup(spark):
        return materialize(user_tag_weights(spark, data_dir))
