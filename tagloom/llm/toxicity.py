"""A toxicity classifier trained by weak supervision.

1. Cheap labeling functions vote on every training text: fixed lexicons and patterns for English,
   and lexicons of words and stems learned from the labeled documents, in any language.
2. A generative label model estimates each labeling function's accuracy, and the correlations
   between them, from the vote pattern counts. Known labels anchor it but are optional.
3. Its posteriors serve as soft labels. Additional terms are selected using all texts, and a
   logistic regression on the densities of the built-in, learned and additional terms is fitted to
   a sample.

Only labeled or duplicated training texts are shuffled, and only once. All texts are materialized
with their votes, so later passes can compute posteriors directly. Lexicons are tables and can be
of any size. Scoring does not shuffle the documents, and joins only the words that may be in the
vocabulary.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.hashing import DEFAULT_SEED, uniform
from tagloom.llm.filters import BloomFilter, build_bloom_filter, split_by_bloom_filter
from tagloom.llm.label_model import LabelModel
from tagloom.llm.lexicons import match_lexicon_terms, learn_lexicon, words_to_terms
from tagloom.llm.ragged import Ragged
from tagloom.llm.tasks import make_batched_udf, text_column
from tagloom.llm.voters import (
    MIN_WORDS,
    LABELING_FUNCTIONS,
    WORD_LISTS,
    apply_labeling_functions,
)
from tagloom.operators.skew import lookup
from tagloom.sources.scratch import (
    IterationCheckpoint,
    Materializer,
    keeps_only_result,
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    tidy_scope,
    write_table,
)

# Prior weights for the bias, total density and hit count. Training regularizes toward these.
_DEFAULT_WEIGHTS = np.array([-4.0, 4.0, 0.5])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier and the ``label_model`` over ``LABELING_FUNCTIONS`` used to train it.

    ``vocabulary`` is an intermediate table of ``term, priority, weight``, so a model fitted in a
    ``scratch_scope`` is valid only within that scope. ``weights`` holds the coefficients of the
    bias and of the features aggregated over all terms.
    """

    vocabulary: DataFrame
    weights: np.ndarray
    label_model: LabelModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 2**22,
) -> ToxicityModel:
    """Fit a model to ``docs`` and the matching ``doc_id, toxic`` rows of ``labels``.

    The learned lexicon uses all labeled texts; the label model and the additional terms use all
    texts, after deduplication. Every informative term is kept. Only the classifier's weights are
    fitted to a sample, of about ``max_examples`` texts and ``max_features`` hits in total. Null and
    conflicting labels are ignored. Without training signal, the classifier falls back to the
    density of ``WORD_LISTS`` terms.
    """
    output_path = new_scratch_path(docs.sparkSession, "table")
    with tidy_scope(docs.sparkSession):
        store_texts = IterationCheckpoint(docs.sparkSession).store
        deduplicated_df, remaining_df = _deduplicate_texts(docs, labels, store_texts)
        lexicon = learn_lexicon(deduplicated_df.where(F.isnotnull("label")))
        texts_df = deduplicated_df.unionByName(remaining_df, allowMissingColumns=True)
        label_model, labeled_df = _apply_weak_labels(
            texts_df, build_bloom_filter(lexicon.select("term")), store_texts
        )
        vocabulary = materialize(_build_vocabulary(learn_lexicon(labeled_df), lexicon))
        examples_df = _extract_features(
            _stratified_sample(labeled_df, max_examples), vocabulary
        )
        weights, term_weights = _fit_logistic_regression(
            _collect_capped_examples(examples_df, max_features)
        )
        term_weights = docs.sparkSession.createDataFrame(term_weights)
        weighted_df = (
            vocabulary.drop("weight")
            .join(term_weights, "term", "left")
            .fillna(0.0, "weight")
        )
        return ToxicityModel(
            write_table(weighted_df, output_path), weights, label_model
        )


def _deduplicate_texts(
    docs: DataFrame, labels: DataFrame, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Split the texts into two DataFrames of ``text_hash, text, weight``.

    The first holds the labeled or duplicated texts, deduplicated and materialized with their
    ``label``. The second holds the remaining texts.
    """

    def resolve_labels(df: DataFrame, key: str, label: Column) -> DataFrame:
        label = F.when(F.avg(label).isin(0, 1), F.avg(label)).alias("label")
        return df.groupBy(key).agg(label, F.count("*").alias("n_copies"))

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_column(), F.lit(1.0).alias("weight")
    )
    texts_df = texts_df.withColumn("key", F.xxhash64("text"))
    resolved_df = resolve_labels(
        labels, "doc_id", (F.col("toxic").cast("int") == 1).cast("double")
    )
    keys_df = materialize(texts_df.select("doc_id", "key"))
    resolved_df = materialize(resolved_df.drop("n_copies"))
    resolved_df = resolve_labels(
        lookup(keys_df, resolved_df, ["doc_id"], "left"), "key", F.col("label")
    )
    resolved_df = materialize(
        resolved_df.where("label IS NOT NULL OR n_copies > 1").drop("n_copies")
    )
    candidates_df, remaining_df = split_by_bloom_filter(
        texts_df.drop("doc_id"), resolved_df
    )
    deduplicated_df = store(
        candidates_df.dropDuplicates(["key"]).join(resolved_df, "key", "left")
    )
    return tuple(
        df.withColumnRenamed("key", "text_hash")
        for df in (deduplicated_df, remaining_df)
    )


def _apply_weak_labels(
    texts_df: DataFrame, lexicon_filter: BloomFilter, store: Materializer
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and fill each missing ``label`` with its posterior.

    ``is_known`` marks the original labels. Only vote pattern counts are collected to the driver,
    and the small number of labeling functions bounds the number of patterns.
    """
    bit_positions = np.arange(len(LABELING_FUNCTIONS))

    def compute_vote_bitmasks(batch: Ragged) -> pa.Array:
        return pa.array(
            (apply_labeling_functions(batch, lexicon_filter) << bit_positions).sum(
                axis=1
            )
        )

    votes_df = store(
        texts_df.withColumn(
            "votes", make_batched_udf(compute_vote_bitmasks, "bigint")("text")
        )
    )
    pattern_counts = votes_df.groupBy("votes", "label").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    patterns, labels, counts = (column.to_numpy() for column in pattern_counts)
    model = LabelModel.fit(patterns[:, None] >> bit_positions & 1, counts, labels)

    def compute_posteriors(batch: Ragged) -> pa.Array:
        return pa.array(model.posteriors(batch.values[:, None] >> bit_positions & 1))

    label = F.coalesce(
        "label", make_batched_udf(compute_posteriors, "double")(F.array("votes"))
    )
    return model, votes_df.withColumns(
        {"is_known": F.isnotnull("label"), "label": label}
    )


def _build_vocabulary(*lexicons: DataFrame) -> DataFrame:
    """Merge ``WORD_LISTS`` and the lexicons into one vocabulary with all weights set to 0.

    Built-in words take priority, followed by each lexicon's terms by descending evidence.
    """
    builtin_terms = words_to_terms(" ".join(WORD_LISTS.values()).split())
    terms_df = lexicons[0].sparkSession.createDataFrame(
        pa.table({"term": builtin_terms})
    )
    terms_df = terms_df.withColumns({"source": F.lit(0), "doubt": F.lit(0.0)})
    for source, lexicon in enumerate(lexicons, 1):
        terms_df = terms_df.union(
            lexicon.select("term", F.lit(source), -F.col("evidence"))
        )
    priority = F.min(F.struct("source", "doubt", "term")).alias("priority")
    return terms_df.groupBy("term").agg(priority, F.lit(0.0).alias("weight"))


def _stratified_sample(labeled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` texts, half from each class, preferring known labels.

    A class's unused quota goes to the other class. ``n_texts`` is the sample weight: the number of
    texts that each sampled row represents.
    """
    is_toxic = F.col("label") >= 0.5
    counts = np.zeros((2, 2))
    for toxic, is_known, n_texts in (
        labeled_df.groupBy(is_toxic, "is_known").count().collect()
    ):
        counts[int(toxic), int(is_known)] = n_texts
    (n_inferred, n_known), n_texts = counts.T, counts.sum(axis=1)
    quotas = (sample_size - n_texts[::-1]).clip(min=max(sample_size / 2, 1))

    def select_by_class(values: np.ndarray) -> Column:
        return F.lit(values.tolist())[is_toxic.cast("int")]

    fraction = F.when(F.col("is_known"), select_by_class(quotas / n_known.clip(min=1)))
    fraction = fraction.otherwise(
        select_by_class((quotas - n_known) / n_inferred.clip(min=1))
    )
    return labeled_df.where(uniform(DEFAULT_SEED, "text_hash") < fraction).select(
        "text_hash",
        "text",
        "label",
        select_by_class((n_texts / quotas).clip(min=1)).alias("n_texts"),
    )


def _extract_features(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace ``text`` with its term ``hits``, per-term ``values`` and ``overall`` features."""

    def log_density(n_occurrences: Column) -> Column:
        return F.log1p(100 * n_occurrences / F.greatest("n_words", F.lit(MIN_WORDS)))

    n_hits = F.aggregate("hits.n_uses", F.lit(0.0), lambda acc, x: acc + x)
    overall_features = F.array(F.lit(1.0), log_density(n_hits), F.log1p(n_hits))
    term_features = F.transform("hits.n_uses", log_density)
    return match_lexicon_terms(df, vocabulary).withColumns(
        {"overall": overall_features, "values": term_features}
    )


def _collect_capped_examples(examples_df: DataFrame, max_features: int) -> pa.Table:
    """Collect the examples to the driver, downsampled to about ``max_features`` hits at most."""
    examples_df, (n_hits,) = materialize_with_metrics(
        examples_df, F.sum(F.size("hits"))
    )
    sampled_df = examples_df.where(
        uniform(DEFAULT_SEED + 1, "text_hash") * (n_hits or 0) < max_features
    )
    columns = "text_hash", "label", "n_texts", "overall", "hits.term", "values"
    return sampled_df.select(*columns).toArrow().sort_by("text_hash")


def _fit_logistic_regression(
    examples: pa.Table, l2_penalty: float = 0.5, n_steps: int = 400
) -> tuple[np.ndarray, pa.Table]:
    """Fit a logistic regression to soft labels using AdaGrad.

    Returns the weights of the ``overall`` features and a ``term, weight`` table.
    """
    overall, hits, values = (
        Ragged.from_arrow(examples[name].combine_chunks())
        for name in ("overall", "term", "values")
    )
    n_dense, (terms, term_indices) = len(_DEFAULT_WEIGHTS), np.unique(
        hits.values, return_inverse=True
    )
    labels = examples["label"].to_numpy()
    sample_weights = examples["n_texts"].to_numpy()
    dense = overall.values.reshape(-1, n_dense)
    prior_weights = np.pad(_DEFAULT_WEIGHTS, (0, len(terms)))
    weights = prior_weights.copy()
    squared_gradient_sum = 1e-9
    for _ in range(n_steps):
        term_logits = Ragged(
            weights[n_dense + term_indices] * values.values, hits.offsets
        ).sums()
        errors = sample_weights * (
            np.exp(-np.logaddexp(0, -dense @ weights[:n_dense] - term_logits)) - labels
        )
        term_gradient = np.bincount(
            term_indices, errors.repeat(hits.lengths) * values.values, len(terms)
        )
        gradient = l2_penalty * (weights - prior_weights) + np.append(
            errors @ dense, term_gradient
        )
        squared_gradient_sum += gradient**2
        weights -= gradient / np.sqrt(squared_gradient_sum)
    return weights[:n_dense], pa.table({"term": terms, "weight": weights[n_dense:]})


@keeps_only_result
def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` for every row. Null or empty texts score like texts with no hits."""
    weights = F.concat(F.lit(model.weights.tolist()), F.col("hits.weight"))
    products = F.zip_with(
        weights, F.concat("overall", "values"), lambda weight, x: weight * x
    )
    logit = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    features_df = _extract_features(
        docs.select("doc_id", text_column()), model.vocabulary
    )
    return features_df.select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))
