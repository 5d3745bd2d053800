"""Discover new synonyms with a model trained on the editor-curated synonym list."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.hashing import DEFAULT_SEED
from tagloom.functions.scores import single_cell_nmi
from tagloom.functions.text import lower_case, orient_edge, tokens
from tagloom.operators.cooccurrence import count_common_items
from tagloom.operators.ranking import add_row_numbers
from tagloom.operators.similarity import related_tags
from tagloom.operators.skew import lookup_columns
from tagloom.operators.spelling import fuzzy_pairs, typo_pairs
from tagloom.operators.vocabulary import count_items, compute_tag_totals
from tagloom.parallel import map_concurrently
from tagloom.sources.scratch import materialize

PAIR_KEYS = ["src", "dst"]


def rank_synonym_candidates(
    item_tags: DataFrame, synonyms: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rank candidate pairs missing from ``synonyms``, most likely first, with supporting metrics.

    A candidate pair has similar spelling, or one tag is among the other's most related tags. A
    random forest is trained to separate known synonyms from the remaining candidates
    (positive-unlabelled learning). Because the list is incomplete, ``score`` underestimates the
    probability of a true synonym, but by a constant factor that preserves the ranking (Elkan and
    Noto, 2008).
    """
    labelled = materialize(
        _build_candidate_features(item_tags)
        .join(
            _known_synonym_pairs(synonyms).withColumn("label", F.lit(1.0)),
            PAIR_KEYS,
            "left",
        )
        .fillna(0.0, "label")
    )
    new_candidates = _score_candidates(labelled, seed).where(F.col("label") == 0)
    columns = [*PAIR_KEYS, "score", "distance", "n_both", "usage_sim"]
    order_by = [F.desc("score"), F.desc("n_both"), "distance", *PAIR_KEYS]
    ranked = add_row_numbers(
        materialize(new_candidates.select(*columns)), order_by, "pos"
    )
    return ranked.select("pos", *columns)


def _known_synonym_pairs(synonyms: DataFrame) -> DataFrame:
    """Return the distinct curated pairs, normalizing case, whitespace and pair order."""
    lowercased = synonyms.select(lower_case("tag"), lower_case("preferred_tag")).toDF(
        "one", "other"
    )
    normalized = lowercased.select(
        *[F.array_join(tokens(name), " ").alias(name) for name in lowercased.columns]
    )
    return (
        normalized.where(F.col("one") != F.col("other"))
        .select(*orient_edge("one", "other"))
        .distinct()
    )


def _with_tag_totals(pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the item count (``n_*``) and occurrence count (``uses_*``) of both tags."""
    return lookup_columns(
        pairs,
        {side: totals.toDF(side, f"n_{side}", f"uses_{side}") for side in PAIR_KEYS},
    )


def _generate_candidates(item_tags: DataFrame, totals: DataFrame) -> DataFrame:
    """Return similarly spelled or related tag pairs in canonical order, with ``n_both``."""
    fuzzy, typos, related = map_concurrently(
        item_tags.sparkSession,
        lambda find_pairs: materialize(find_pairs(item_tags)),
        [fuzzy_pairs, typo_pairs, related_tags],
    )
    tag_structs = [
        F.struct(F.col(f"n_{side}").alias("n"), F.col(side).alias("tag"))
        for side in PAIR_KEYS
    ]
    frequency_ordered_pairs = _with_tag_totals(fuzzy.union(typos), totals).select(
        F.least(*tag_structs)["tag"].alias("src"),
        F.greatest(*tag_structs)["tag"].alias("dst"),
    )
    spelling_pairs = count_common_items(materialize(frequency_ordered_pairs), item_tags)
    usage_pairs = related.select("tag", "related_tag", "n_both")
    return (
        spelling_pairs.union(usage_pairs)
        .select(*orient_edge(*PAIR_KEYS), "n_both")
        .distinct()
    )


def _build_candidate_features(item_tags: DataFrame) -> DataFrame:
    """Return candidate pairs with ``distance``, ``n_both``, ``usage_sim`` and ``features``."""
    totals = materialize(compute_tag_totals(item_tags))
    n_src = F.col("n_src")
    n_dst = F.col("n_dst")
    n_both = F.col("n_both")
    usage_sim = F.when(
        n_both > 0, single_cell_nmi(n_src, n_dst, n_both, count_items(item_tags))
    )
    min_uses = F.least("uses_src", "uses_dst")
    max_uses = F.greatest("uses_src", "uses_dst")
    features = [
        F.col("distance"),
        F.col("distance") / F.length("src"),
        F.length("dst"),
        F.col("usage_sim"),
        n_both,
        n_both / F.least(n_src, n_dst),
        n_both / F.greatest(n_src, n_dst),
        min_uses,
        max_uses,
        min_uses / max_uses,
    ]
    return (
        _with_tag_totals(_generate_candidates(item_tags, totals), totals)
        .withColumn("distance", F.levenshtein("src", "dst"))
        .withColumn("usage_sim", F.coalesce(usage_sim, F.lit(0.0)))
        .withColumn("features", F.array(*features))
    )


def _score_candidates(labelled: DataFrame, seed: int) -> DataFrame:
    if labelled.where(F.col("label") == 1).isEmpty():
        return labelled.withColumn("score", F.lit(0.0))
    examples = labelled.withColumn("features", array_to_vector("features"))
    forest = RandomForestRegressor(
        numTrees=24, maxDepth=7, minInstancesPerNode=3, seed=seed, predictionCol="score"
    )
    return forest.fit(examples).transform(examples)
