"""Match lexicons of words and stems against texts, and learn them from labelled texts.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A term is an
integer ID for either a whole word or a stem (a short byte prefix shared by inflected forms).
A lexicon is a table of terms. Tasks prefilter with a Bloom filter of the lexicon, so only candidate
matches are joined with it.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.hashing import DEFAULT_SEED, uniform
from tagloom.llm.filters import BloomFilter, build_bloom_filter
from tagloom.llm.ragged import Ragged, lengths_to_offsets
from tagloom.llm.tasks import Columns, make_batched_udf, map_texts, to_struct_array
from tagloom.llm.words import (
    ASCII_NON_ALPHANUMERICS,
    hash_strings,
    prefix_to_uint64,
    split_words,
)
from tagloom.operators.skew import lookup
from tagloom.sources.scratch import keeps_only_result, materialize

_STEM_BYTES = range(3, 9)

# Cap a term's count per text, and scale it down if the term is below this fraction of the text's
# words, because long texts contain many terms incidentally.
_MAX_USES_PER_TEXT, _FULL_SHARE = 5, 0.003

_BATCH_BYTES = 2**21


def extract_word_terms(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each text's word IDs and a matrix of terms indexed by word ID (0 means no term)."""
    words = split_words(texts, ASCII_NON_ALPHANUMERICS, fold_case=True)
    encoded = words.spellings.to_binary().dictionary_encode()
    distinct_words = Ragged.from_arrow(encoded.dictionary)
    stems = [prefix_to_uint64(distinct_words, n) for n in _STEM_BYTES]
    terms = np.column_stack([*stems, hash_strings(encoded.dictionary)]).view(np.int64)
    return words.by_text(encoded.indices.to_numpy()), terms


def words_to_terms(words: Sequence[str]) -> np.ndarray:
    """Return the whole-word terms for the given lowercase words."""
    return hash_strings(pa.array(words, pa.binary())).view(np.int64)


def match_lexicon_terms(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Replace ``text`` with ``n_words`` and ``hits``, its matches in the lexicon.

    ``lexicon`` is a materialized table of ``term, priority, weight``. A word that matches several
    terms counts towards the one with the lowest ``priority`` value. ``hits`` is an array of
    ``term, weight, n_uses`` sorted by term.
    """
    term_filter = build_bloom_filter(lexicon.select("term"))

    def find_candidates(texts: Ragged) -> pa.Array:
        words, terms = extract_word_terms(texts)
        is_candidate = term_filter.may_hold(terms) & (terms != 0)
        candidate_words = words.where(is_candidate.any(axis=1).take(words.values))
        pairs, n_uses = np.unique(
            candidate_words.owners() << 32 | candidate_words.values, return_counts=True
        )
        doc_ids, word_ids = np.divmod(pairs, 2**32)
        pair_idx, term_idx = np.nonzero(is_candidate[word_ids])
        candidates = to_struct_array(
            word=word_ids[pair_idx],
            term=terms[word_ids[pair_idx], term_idx],
            n_uses=n_uses[pair_idx],
        )
        offsets = pa.array(
            doc_ids[pair_idx].searchsorted(range(len(texts) + 1)), pa.int32()
        )
        return to_struct_array(
            n_words=words.lengths, uses=pa.ListArray.from_arrays(offsets, candidates)
        )

    schema = (
        "n_words bigint, uses array<struct<word: bigint, term: bigint, n_uses: bigint>>"
    )
    scanned = df.withColumn("text", make_batched_udf(find_candidates, schema)("text"))
    row_id = F.monotonically_increasing_id().alias("serial")
    scanned = materialize(scanned.select("*", "text.*", row_id).drop("text"))
    matches = lookup(
        scanned.select("serial", F.inline("uses")), lexicon, ["term"]
    ).repartition("serial")
    hits = (
        matches.groupBy("serial", "word", "n_uses")
        .agg(F.min_by(F.struct("term", "weight"), "priority").alias("entry"))
        .groupBy("serial", "entry.term", "entry.weight")
        .agg(F.sum("n_uses").alias("n_uses"))
        .groupBy("serial")
        .agg(
            F.sort_array(F.collect_list(F.struct("term", "weight", "n_uses"))).alias(
                "hits"
            )
        )
    )
    joined = scanned.drop("uses").join(hits, "serial", "left").drop("serial")
    return joined.withColumn("hits", F.coalesce("hits", F.array()))


def _count_batch_terms(
    texts: Ragged, labels: pa.Array, weights: pa.Array, term_filter: BloomFilter | None
) -> Columns:
    words, terms = extract_word_terms(texts)
    terms = terms * term_filter.may_hold(terms) if term_filter else terms
    term_ids, distinct_terms = pd.factorize(terms[terms != 0])
    word_terms = Ragged(term_ids, lengths_to_offsets((terms != 0).sum(axis=1))).take(
        words.values
    )
    pairs = words.owners().repeat(word_terms.lengths) << 32 | word_terms.values
    pairs, n_uses = np.unique(pairs, return_counts=True)
    doc_ids, term_ids = np.divmod(pairs, 2**32)
    frequency_scale = (n_uses / words.lengths[doc_ids] / _FULL_SHARE).clip(max=1)
    label = labels.to_numpy()[doc_ids]
    scaled_counts = n_uses.clip(max=_MAX_USES_PER_TEXT) * frequency_scale
    weighted_stats = (
        np.stack([label, scaled_counts, label * scaled_counts])
        * weights.to_numpy()[doc_ids]
    )
    return distinct_terms, *(
        np.bincount(term_ids, stat, len(distinct_terms)) for stat in weighted_stats
    )


def _aggregate_term_counts(
    examples: DataFrame, term_filter: BloomFilter | None = None
) -> DataFrame:
    def count_batch(texts: Ragged, labels: pa.Array, weights: pa.Array) -> Columns:
        return _count_batch_terms(texts, labels, weights, term_filter)

    schema = "term bigint, n_texts double, uses double, marked double"
    partial_counts = map_texts(
        examples.select("text", "label", "weight"), count_batch, schema, _BATCH_BYTES
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )


@keeps_only_result
def learn_lexicon(
    examples: DataFrame, min_precision: float = 0.7, min_evidence: float = 12
) -> DataFrame:
    """Return ``term, evidence`` for all terms predictive of class 1 in ``text, label, weight`` rows.

    Labels may be probabilities. A term must occur in at least two positive texts, have at least
    ``min_precision`` of its occurrences in positive texts, and reach a log-likelihood ratio of
    ``min_evidence`` against the hypothesis that it is spread evenly over all texts.
    """
    positive_rate = (F.sum(F.col("label") * F.col("weight")) + 1) / (
        F.sum("weight") + 2
    )
    base = examples.agg(positive_rate).first()[0] or 0.5
    criteria = base, max(min_precision, base), min_evidence
    candidate_filter = build_bloom_filter(
        _find_candidate_terms(examples, *criteria), slots_each=0.5
    )
    return _drop_redundant_stems(
        _select_predictive_terms(
            _aggregate_term_counts(examples, candidate_filter), *criteria
        )
    )


@keeps_only_result
def _find_candidate_terms(
    examples: DataFrame, base: float, min_precision: float, min_evidence: float
) -> DataFrame:
    """Return every ``term`` that could meet the thresholds, using a subset of the examples.

    The subset is the likely positives plus a similarly sized sample of the rest, which rules out
    common words. Skipped texts have labels below ``min_precision / 2``, so they can only lower a
    term's precision and, if the term is precise enough, add at most ``1 - min_precision`` per
    positive occurrence. Each occurrence contributes at most ``-log(base)`` of evidence.
    """
    is_sampled = (F.col("label") >= min_precision / 2) | (
        uniform(DEFAULT_SEED, "text") < base
    )
    totals = _aggregate_term_counts(examples.where(is_sampled))
    max_evidence = F.col("marked") * (2 - min_precision) * -F.log(F.lit(base))
    is_candidate = (max_evidence >= min_evidence) & (
        _smoothed_precision(base) >= min_precision
    )
    return totals.where(is_candidate).select("term")


def _smoothed_precision(base: float) -> Column:
    return (F.col("marked") + base) / (F.col("uses") + 1)


@keeps_only_result
def _select_predictive_terms(
    totals: DataFrame, base: float, min_precision: float, min_evidence: float
) -> DataFrame:
    n_positive = F.col("marked")
    n_negative = F.col("uses") - F.col("marked")
    precision = _smoothed_precision(base)
    evidence = n_positive * F.log(precision / base) + n_negative * F.log(
        (1 - precision) / (1 - base)
    )
    is_predictive = (precision >= min_precision) & (evidence >= min_evidence)
    predictive_terms = totals.where(is_predictive & (F.col("n_texts") > 1.5))
    return predictive_terms.select(
        "term", "marked", F.round(evidence, 6).alias("evidence")
    )


def _drop_redundant_stems(terms: DataFrame) -> DataFrame:
    """Drop a stem if one longer stem covers nearly all its positive occurrences.

    The shorter stem would only add matches on unrelated words.
    """
    stems = F.array(
        *(F.col("term").bitwiseAND(256**n_bytes - 1) for n_bytes in _STEM_BYTES[:-1])
    )
    stem = F.explode(F.array_remove(stems, F.col("term"))).alias("term")
    prefixes = terms.select(stem, "marked")
    longer_stem_counts = prefixes.groupBy("term").agg(
        F.max("marked").alias("of_longer")
    )
    joined = terms.join(longer_stem_counts, "term", "left").fillna(0.0, "of_longer")
    return joined.where(F.col("of_longer") < 0.9 * F.col("marked")).select(
        "term", "evidence"
    )
