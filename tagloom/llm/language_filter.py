"""Validate the language labels of a corpus by two-fold cross-validation.

A model tends to reproduce the labels of its training texts, so the corpus is split into two folds,
with duplicates in the same fold, and each fold is scored by a model trained on the other.
Mislabelled texts are relabelled. Texts in an unknown language are dropped, even if a few similar
texts share the same wrong label: the model learns their characters, but still assigns them a much
higher surprisal than its typical texts.
"""

from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.filters import split_by_bloom_filter
from tagloom.llm.language_id import LanguageModel, fit_language_model, score_languages
from tagloom.llm.tasks import to_keyed_rows, text_column
from tagloom.operators.skew import lookup, materialize_groups
from tagloom.parallel import map_concurrently
from tagloom.sources.scratch import keeps_only_result, materialize


@dataclass(frozen=True)
class VerificationConfig:
    """Thresholds for relabelling or dropping a text.

    A text is checked only if it has at least ``min_words`` and the other fold has at least
    ``min_language_words`` with the same label (with any label, if the text is unlabelled). It is
    relabelled if another language scores at least ``min_score``. It is dropped if its probability
    of being in a known language is below ``min_known``, or if its surprisal exceeds the baseline of
    its predicted language by more than ``max_surprise``. Surprisal is normalised by that of a
    uniform model; an excess of 0.25 means the average piece is about fifteen times less probable.
    """

    min_words: int = 10
    min_language_words: int = 1000
    min_score: float = 0.99
    min_known: float = 0.5
    max_surprise: float = 0.25


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_known: float = 0.5
) -> DataFrame:
    """Keep rows that have letters and are in a known language with probability >= ``min_known``.

    Rows are returned unchanged. A text that matches several known languages equally well is kept.
    A model with no languages rejects only texts without letters.
    """
    is_unknown = F.col("known") < (0 if model.languages.isEmpty() else min_known)
    scored = materialize(score_languages(docs, model))
    rejected = scored.where((F.col("n_words") == 0) | is_unknown)
    candidates, unaffected = split_by_bloom_filter(to_keyed_rows(docs), rejected)
    return (
        candidates.join(rejected, "key", "left_anti").union(unaffected).select("row.*")
    )


def verify_languages(
    docs: DataFrame,
    ranks_file: str | Path,
    scrutiny: VerificationConfig = VerificationConfig(),
) -> DataFrame:
    """Keep the rows that are in one of the corpus's languages, correcting a wrong or null ``lang``.

    Rows without letters, including null and empty texts, are dropped. Texts and languages too small
    to check are left unchanged. Duplicate rows get the same outcome, and no other column changes.
    Only dropped or relabelled rows are shuffled. An empty input gives an empty result.
    """
    changes = _changes(docs, ranks_file, scrutiny)
    key = F.col("key").withField("lang", F.col("row.lang").cast("string"))
    candidates, unaffected = split_by_bloom_filter(
        to_keyed_rows(docs).withColumn("key", key), changes
    )
    retained = candidates.join(changes, "key", "left").where(
        ~F.col("is_dropped").eqNullSafe(True)
    )
    lang = F.coalesce(
        F.col("correction").cast(docs.schema["lang"].dataType), F.col("row.lang")
    )
    corrected = retained.select(
        "key", F.col("row").withField("lang", lang).alias("row")
    )
    return corrected.union(unaffected).select("row.*")


@keeps_only_result
def _changes(
    docs: DataFrame, ranks_file: str | Path, scrutiny: VerificationConfig
) -> DataFrame:
    """Return ``key, is_dropped, correction`` for the rows to drop or relabel."""
    fold = F.xxhash64(text_column()) < 0
    label = F.col("lang").cast("string").alias("lang")

    def score_fold(held_out: bool) -> DataFrame:
        model = fit_language_model(docs.where(fold != held_out), ranks_file)
        return materialize(score_languages(docs.where(fold == held_out), model, label))

    scored = DataFrame.union(
        *map_concurrently(docs.sparkSession, score_fold, [False, True])
    )
    scored = scored.withColumn("half", F.col("key.text_hash") < 0)
    scored = _with_baseline_surprisal(_with_training_word_count(scored))

    is_checkable = F.col("n_learned") >= scrutiny.min_language_words
    is_checkable &= F.col("n_words") >= scrutiny.min_words
    excess_surprisal = F.try_divide("cost", "chance_cost") - F.col("usual_surprise")
    is_unknown = (excess_surprisal > scrutiny.max_surprise).eqNullSafe(True)
    is_unknown |= F.col("known") < scrutiny.min_known
    is_mislabelled = (F.col("lang") != F.col("lang_pred")) & (
        F.col("score") >= scrutiny.min_score
    )
    changes = scored.select(
        F.col("key").withField("lang", F.col("lang")).alias("key"),
        ((F.col("n_words") == 0) | (is_checkable & is_unknown)).alias("is_dropped"),
        F.when(
            is_checkable & (F.isnull("lang") | is_mislabelled), F.col("lang_pred")
        ).alias("correction"),
    )
    return changes.where(F.col("is_dropped") | F.isnotnull("correction")).distinct()


def _with_training_word_count(scored: DataFrame) -> DataFrame:
    """Add ``n_learned``: the other fold's word count for the row's label, or all labels if null."""
    label_keys = F.explode(F.array(F.array("lang"), F.array())).alias("topic")
    training_rows = scored.dropna(subset="lang").select(
        label_keys, (~scored.half).alias("half"), "n_words"
    )
    word_counts = training_rows.groupBy("topic", "half").agg(
        F.sum("n_words").alias("n_learned")
    )
    keyed = scored.withColumn("topic", F.array_compact(F.array("lang")))
    return lookup(keyed, materialize(word_counts), ["topic", "half"], "left").fillna(
        0, "n_learned"
    )


def _with_baseline_surprisal(scored: DataFrame) -> DataFrame:
    """Add ``usual_surprise``: the overall normalised surprisal per predicted language and fold."""
    scored = materialize(scored)
    surprisal = F.try_divide(F.sum("cost"), F.sum("chance_cost")).alias(
        "usual_surprise"
    )
    baselines = scored.groupBy("lang_pred", "half").agg(
        F.count("*").alias("n_rows"), surprisal
    )
    baselines, hot_languages = materialize_groups(baselines, ["lang_pred", "half"])
    return hot_languages.lookup(scored, baselines)
