"""Language identification with unigram models that marginalise over all segmentations.

Each language has its own distribution over the pieces of one fixed, public vocabulary. A word's
likelihood is the sum over all its segmentations, computed by the forward algorithm, and a text's is
the product over its words. Words are the pre-tokens that contain letters, with A-Z lowercased.

The models are trained by expectation maximisation (EM). The corpus is scanned once to count words
per language, and the iterations run on those counts. The result is a sparse table. Languages are
fitted and scored in blocks, so their number is unlimited. Prediction does not shuffle text.

Some known language always scores highest, even for a text in none of them, so an extra background
model represents all unknown languages. It favours the pieces that known languages rarely use.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.lattice import PieceTrie
from tagloom.llm.pretokens import MemoCache, Pretokenizer
from tagloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from tagloom.llm.tasks import (
    Columns,
    make_batched_udf,
    document_key,
    map_texts,
    to_struct_array,
    sum_over_tasks,
    iter_text_batches,
    text_column,
)
from tagloom.llm.vocabularies import read_ranks
from tagloom.operators.ranking import add_row_numbers
from tagloom.operators.skew import HotKeys, lookup
from tagloom.sources.scratch import (
    IterationCheckpoint,
    keeps_only_result,
    materialize,
    new_scratch_path,
    scratch_scope,
    write_table,
)
from tagloom.sources.tables import empty_table

UNDETERMINED = "und"

# Longer words are split, which bounds the number of steps in the forward algorithm.
MAX_WORD_BYTES = 256

# Prior probability that a text is in none of the known languages.
_UNKNOWN_LANGUAGE_PRIOR = 0.01

# Size limits per lattice: bytes of words, and bytes of words times the number of models.
_LATTICE_BYTES, _LATTICE_CELLS = 2**18, 2**19

# Size limit per scoring batch: bytes of text times the number of models.
_BATCH_CELLS = 2**25

_LANGUAGES_SCHEMA = (
    "lang string, block int, n_documents bigint, pieces array<int>, shares array<float>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``smoothing`` is the weight of the distribution shared by all languages.

    The driver and each worker hold ``block_languages`` models at a time; this does not affect results.
    """

    iterations: int = 3
    smoothing: float = 0.01
    block_languages: int = 128


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``languages`` is a scratch table of ``pieces`` and probabilities (``shares``).

    A model fitted inside a ``scratch_scope`` is only valid within it. ``common`` is the smoothing
    distribution shared by all languages, and ``other`` is the background model for unknown ones.
    """

    languages: DataFrame
    n_blocks: int
    n_documents: int
    common: np.ndarray
    other: np.ndarray
    trie: PieceTrie
    smoothing: float


def _extract_words(
    pretokenizer: Pretokenizer, texts: Ragged
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of a batch and each text's offset into them."""
    lowercased = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
    pretokens = pretokenizer.split(Ragged(lowercased, texts.offsets))
    spellings = pretokens.spellings
    is_word = pretokens.has_letters
    offsets = pretokens.offsets
    if spellings.lengths.max(initial=0) > MAX_WORD_BYTES:
        n_parts = -(-spellings.lengths // MAX_WORD_BYTES)
        part_offsets = np.append(
            concat_ranges(spellings.starts, n_parts, step=MAX_WORD_BYTES),
            len(lowercased),
        )
        spellings = Ragged(lowercased, part_offsets)
        is_word = is_word.repeat(n_parts)
        offsets = lengths_to_offsets(n_parts)[offsets]
    return spellings.to_binary().filter(is_word), lengths_to_offsets(is_word)[offsets]


def fit_language_model(
    docs: DataFrame, ranks_file: str | Path, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``, without sampling."""
    trie = PieceTrie(read_ranks(ranks_file))
    labelled = docs.select(text_column(), F.col("lang").cast("string")).dropna(
        subset="lang"
    )
    languages = _fit_languages(labelled, trie, config)
    totals = F.count("*"), F.max("block") + 1, F.sum("n_documents")
    n_languages, n_blocks, n_documents = (
        total or 1 for total in languages.agg(*totals).first()
    )

    by_piece = languages.select(F.inline(F.arrays_zip("pieces", "shares"))).groupBy(
        "pieces"
    )
    pieces, *piece_stats = (
        by_piece.agg(F.sum("shares"), F.max("shares")).toArrow().columns
    )
    sum_probs, max_probs = (
        np.bincount(pieces, column, trie.n_pieces) for column in piece_stats
    )
    # A piece unseen in every language gets the same probability in all, so it favours none of them.
    common = (sum_probs / n_languages + 1 / trie.n_pieces) / 2
    is_unused = max_probs < config.smoothing / trie.n_pieces / 2
    background = is_unused / max(is_unused.sum(), 1)
    return LanguageModel(
        languages, n_blocks, n_documents, common, background, trie, config.smoothing
    )


def _fit_languages(
    labelled: DataFrame, trie: PieceTrie, config: TrainingConfig
) -> DataFrame:
    spark = labelled.sparkSession
    output_path = new_scratch_path(labelled.sparkSession, "table")
    write_table(empty_table(spark, _LANGUAGES_SCHEMA), output_path)
    with scratch_scope(spark):
        counts = _count_words(labelled)
        sizes = counts.groupBy("lang").agg(F.count("*").alias("n_rows"))
        doc_counts = labelled.groupBy("lang").agg(F.count("*").alias("n_documents"))
        sizes = materialize(doc_counts.join(sizes, "lang", "left").fillna(0))
        block = F.floor(F.col("number") / config.block_languages).cast("int")
        sizes = materialize(
            add_row_numbers(sizes, ["lang"], "number", 0).withColumn("block", block)
        )

        block_positions = sizes.select(
            "lang", "block", sizes.number % config.block_languages
        )
        counts = (
            HotKeys.from_counts(sizes, ["lang"])
            .lookup(counts, block_positions)
            .drop("lang")
        )
        counts = counts.toDF("word", "n", "block", "column")
        counts = write_table(
            counts, new_scratch_path(spark, "table"), partition_by="block"
        )
        for block_id in range(-(-sizes.count() // config.block_languages)):
            in_block = F.col("block") == block_id
            block_langs = sizes.where(in_block).toArrow().sort_by("number")
            probs = _fit_block(
                counts.where(in_block).drop("block"), len(block_langs), trie, config
            )
            fitted = block_langs.select(["lang", "block", "n_documents"])
            for name, column in zip(["pieces", "shares"], _to_sparse(probs)):
                fitted = fitted.append_column(name, column.to_lists())
            spark.createDataFrame(fitted).coalesce(1).write.mode("append").parquet(
                output_path
            )
    return spark.read.schema(_LANGUAGES_SCHEMA).parquet(output_path)


@keeps_only_result
def _count_words(labelled: DataFrame) -> DataFrame:
    pretokenizer = Pretokenizer()

    def count_batch(texts: Ragged, labels: pa.Array) -> Columns:
        (words, offsets), labels = (
            _extract_words(pretokenizer, texts),
            labels.dictionary_encode(),
        )
        lang_ids = labels.indices.to_numpy().repeat(np.diff(offsets))
        pairs = pa.table({"word": words, "lang": lang_ids})
        pair_counts = pairs.group_by(["word", "lang"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        words, lang_ids, counts = (column.combine_chunks() for column in pair_counts)
        return words, labels.dictionary.take(lang_ids), counts

    partial_counts = map_texts(
        labelled, count_batch, "word binary, lang string, n bigint"
    )
    return partial_counts.groupBy("word", "lang").agg(F.sum("n").alias("n"))


def _fit_block(
    counts: DataFrame, n_languages: int, trie: PieceTrie, config: TrainingConfig
) -> np.ndarray:
    """Estimate the piece probabilities of each language in a block by EM."""
    probs = np.full((n_languages, trie.n_pieces), 1 / trie.n_pieces)
    for _ in range(config.iterations):
        smoothed = (1 - config.smoothing) * probs + config.smoothing / trie.n_pieces
        probs = _expected_piece_counts(counts, trie, np.log(smoothed, dtype=np.float32))
        probs /= probs.sum(axis=1, keepdims=True).clip(min=1)
    return probs


def _expected_piece_counts(
    counts: DataFrame, trie: PieceTrie, model: np.ndarray
) -> np.ndarray:
    def run_e_step(batches: Iterator[tuple]) -> Iterator[np.ndarray]:
        expected = np.zeros(model.size)
        for words, word_counts, lang_ids in batches:
            lattice = trie.lattice(words)
            flat_indices = (
                lang_ids.to_numpy()[lattice.words] * trie.n_pieces + lattice.pieces
            )
            edge_counts = (
                lattice.edge_posteriors(model.ravel()[flat_indices])
                * word_counts.to_numpy()[lattice.words]
            )
            np.add.at(expected, flat_indices, edge_counts)
        yield expected

    return sum_over_tasks(counts, run_e_step, model.size, _LATTICE_BYTES).reshape(
        model.shape
    )


def _to_sparse(probs: np.ndarray) -> tuple[Ragged, Ragged]:
    (rows, pieces), offsets = np.nonzero(probs), lengths_to_offsets(
        np.count_nonzero(probs, axis=1)
    )
    values = probs[rows, pieces].astype(np.float32)
    return Ragged(pieces.astype(np.int32), offsets), Ragged(values, offsets)


class _Block:
    """Scores texts with one block's language models, then the background and uniform models."""

    FIELDS = """best struct<cost: double, lang: string>, total double, other double, chance double,
        n_words bigint"""

    def __init__(self, model: LanguageModel, block_id: int):
        rows = (
            model.languages.where(F.col("block") == block_id).toArrow().sort_by("lang")
        )
        pieces, piece_probs = (
            Ragged.from_arrow(rows[name].combine_chunks())
            for name in ("pieces", "shares")
        )
        probs = np.zeros((model.trie.n_pieces, len(rows) + 2), np.float32)
        probs[pieces.values, pieces.owners()], probs[:, -2] = (
            piece_probs.values,
            model.other,
        )
        probs = (1 - model.smoothing) * probs + np.float32(
            model.smoothing * model.common[:, None]
        )
        probs[:, -1] = 1 / len(probs)
        self.log_probabilities = np.log(probs)
        self.trie = model.trie
        self.names = pa.array([*rows["lang"].to_pylist(), UNDETERMINED])
        self.log_priors = np.log(rows["n_documents"].to_numpy() / model.n_documents)
        self.splitter, self.memo = Pretokenizer(), MemoCache(self._score_words)

    def judge(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with the ``FIELDS`` columns. All numbers but ``n_words`` are in log space."""
        batch_bytes = _BATCH_CELLS // max(self.log_probabilities.shape[1], 8)
        scores = make_batched_udf(self.identify, self.FIELDS, batch_bytes)("text")
        return docs.withColumn("text", scores).select(
            *docs.drop("text").columns, "text.*"
        )

    def identify(self, texts: Ragged) -> pa.Array:
        words, offsets = _extract_words(self.splitter, texts)
        scores, word_indices = self.memo.lookup(words)
        by_model = (
            scores.flatten().to_numpy().reshape(-1, self.log_probabilities.shape[1]).T
        )
        *log_likelihoods, background, uniform = [
            Ragged(m.astype(float)[word_indices], offsets).sums() for m in by_model
        ]
        log_joint = np.column_stack(
            [
                *map(np.add, log_likelihoods, self.log_priors),
                np.full(len(texts), -np.inf),
            ]
        )
        return to_struct_array(
            best=to_struct_array(
                cost=-log_joint.max(axis=1),
                lang=self.names.take(log_joint.argmax(axis=1)),
            ),
            total=np.logaddexp.reduce(log_joint, axis=1),
            other=background,
            chance=uniform,
            n_words=np.diff(offsets),
        )

    def _score_words(self, words: pa.Array) -> pa.Array:
        log_probs = self.log_probabilities
        n_models = self.log_probabilities.shape[1]
        batches = iter_text_batches(
            [pa.record_batch({"word": words})], _LATTICE_CELLS // n_models
        )
        scores = [
            self.trie.lattice(batch).log_marginals(log_probs) for (batch,) in batches
        ]
        flat_scores = np.concatenate([log_probs[:0], *scores]).ravel()
        return pa.FixedSizeListArray.from_arrays(flat_scores, n_models)


def score_languages(
    docs: DataFrame, model: LanguageModel, *extra_columns: Column
) -> DataFrame:
    """Return each row's ``document_key``, the ``extra_columns`` and its language scores.

    ``known`` is the probability that the text is in any known language, and ``score`` is the
    probability of ``lang_pred`` given that it is. ``cost`` is the text's negative log-probability in
    that language, and ``chance_cost`` is the same under a uniform model. A text without letters has
    ``n_words`` of 0. Such texts, and all texts if the model has no languages, are predicted as
    ``und`` with ``known`` and ``score`` of 0. Ties go to the language whose name sorts first.
    """
    texts = docs.select(document_key(), text_column())
    checkpoint = IterationCheckpoint(docs.sparkSession)
    scored = _Block(model, 0).judge(
        docs.select(document_key(), text_column(), *extra_columns)
    )
    for block_id in range(1, model.n_blocks):
        block_scores = _Block(model, block_id).judge(texts).groupBy("key")
        block_scores = materialize(
            block_scores.agg(F.min("best").alias("rival"), F.min("total").alias("more"))
        )
        total = F.greatest("total", "more") + F.log1p(
            F.exp(-F.abs(F.col("total") - F.col("more")))
        )
        merged = {"best": F.least("best", "rival"), "total": total}
        scored = lookup(checkpoint.store(scored), block_scores, ["key"])
        scored = scored.withColumns(merged).drop("rival", "more")

    has_prediction = (F.col("n_words") > 0) & (F.col("total") > -np.inf)
    unknown_odds = (
        F.exp(F.col("other") - F.col("total"))
        * _UNKNOWN_LANGUAGE_PRIOR
        / (1 - _UNKNOWN_LANGUAGE_PRIOR)
    )
    output_columns = {
        "lang_pred": F.when(has_prediction, F.col("best.lang")).otherwise(UNDETERMINED),
        "score": F.when(
            has_prediction, F.exp(-F.col("best.cost") - F.col("total"))
        ).otherwise(0.0),
        "known": F.when(has_prediction, 1 / (1 + unknown_odds)).otherwise(0.0),
        "cost": F.col("best.cost"),
        "chance_cost": -F.col("chance"),
    }
    return scored.withColumns(output_columns).drop("best", "total", "other", "chance")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score, n_words`` for every row; see ``score_languages``."""
    return score_languages(docs, model).select(
        "key.doc_id", "lang_pred", "score", "n_words"
    )
