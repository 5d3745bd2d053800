"""Score documents by masked pseudo-likelihood.

Each token is masked in turn and predicted from its left and right context, and a document's score
is the sum of those log-probabilities. Tokens are the pre-tokens of byte-level tokenizers: words,
numbers, and runs of punctuation or whitespace.

The network predicts a token's output class, called a cell. Frequent tokens each have their own
cell, while rarer ones split a cell's probability in proportion to their counts. Workers hold only
the vocabulary of most frequent tokens. Out-of-vocabulary (OOV) tokens, the tail, share the last
cell, and their counts stay in a table that is joined to the documents.

Counts cover every token in the corpus, and training covers every distinct passage. Passages are
sharded, and sorted within each shard, by content hash. In each round, a set of shards runs
stochastic gradient descent from the same weights, and the results are averaged. Each round has as
many shards as all previous rounds combined, so early steps are sequential and later ones use the
whole cluster. Training therefore depends only on the data. It shuffles token ids, but never text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.pretokens import Pretokens, Pretokenizer
from tagloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from tagloom.llm.tasks import (
    Columns,
    make_batched_udf,
    map_texts,
    to_struct_array,
    sum_over_tasks,
    text_column,
)
from tagloom.llm.window_network import Stretch, WindowNetwork
from tagloom.operators.skew import HotKeys
from tagloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
    write_table,
)
from tagloom.tuning import get_shuffle_partitions

# Longer tokens are treated as OOV, which bounds the vocabulary's size in bytes.
_MAX_TOKEN_BYTES = 64


@dataclass(frozen=True)
class MaskedModelConfig:
    """Model hyperparameters. ``radius`` is the context size on each side of the masked token.

    Each training step processes ``step_tokens`` tokens, and each shard processes about
    ``shard_tokens`` between weight averaging steps.
    """

    vocabulary_size: int = 2**16
    own_embeddings: int = 2048
    grid_side: int = 24
    radius: int = 2
    width: int = 16
    step_tokens: int = 2048
    shard_tokens: int = 2**19
    learning_rate: float = 0.2


class Vocabulary:
    """Tokens by descending frequency, followed by one entry for an OOV token with a count of 1."""

    def __init__(self, tokens: pa.Array, counts: np.ndarray, config: MaskedModelConfig):
        self.tokens = tokens
        self.radius = config.radius
        self.splitter = Pretokenizer()
        n_cells = config.grid_side**2
        n_dedicated = min(3 * n_cells // 4, len(tokens))
        cum_counts = lengths_to_offsets(counts[n_dedicated:-1])
        shared_cells = (
            cum_counts[:-1] / max(cum_counts[-1], 1) * (n_cells - 1 - n_dedicated)
        ).astype(np.int64)
        self.cells = np.concatenate(
            [np.arange(n_dedicated), n_dedicated + shared_cells, [n_cells - 1]]
        )
        self.cell_counts = np.bincount(self.cells, counts).clip(min=1e-6)
        self.log_shares = np.log(counts / self.cell_counts[self.cells])
        self.log_shares[-1] -= np.log(counts[-1])

        # Tokens without a dedicated embedding use their cell's. The last input id is padding.
        ranks = np.arange(len(counts))
        self.inputs = np.where(
            ranks < config.own_embeddings, n_cells + ranks, self.cells
        )
        self.n_inputs = n_cells + config.own_embeddings + 1
        self.input_type = np.min_scalar_type(self.n_inputs)
        self.cell_of_input = np.zeros(self.n_inputs, np.int64)
        self.cell_of_input[self.inputs] = self.cells

    def entries(self, texts: Ragged) -> Ragged:
        """Encode each text as token ids."""
        return self.entries_of(self.splitter.split(texts))

    def entries_of(self, pretokens: Pretokens) -> Ragged:
        """Encode pre-tokenized texts as token ids."""
        token_ids = pc.index_in(pretokens.spellings.to_binary(), self.tokens)
        return pretokens.by_text(token_ids.fill_null(len(self.tokens)).to_numpy())

    def tail_uses(self, pretokens: Pretokens, token_ids: Ragged) -> pa.Array:
        """Count each text's distinct OOV tokens, as a list of ``token, n_uses`` structs."""
        oov_positions = np.flatnonzero(token_ids.values == len(self.tokens))
        encoded = (
            pretokens.spellings.to_binary().take(oov_positions).dictionary_encode()
        )
        pairs = token_ids.owners_at(oov_positions) << 32 | encoded.indices.to_numpy()
        pairs, n_uses = np.unique(pairs, return_counts=True)
        text_indices, token_indices = np.divmod(pairs, 2**32)
        oov_counts = to_struct_array(
            token=encoded.dictionary.take(token_indices), n_uses=n_uses
        )
        offsets = np.searchsorted(text_indices, np.arange(len(token_ids) + 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), oov_counts)

    def stretch(self, token_ids: Ragged) -> Stretch:
        """Pack texts into one sequence, padded so that no context window spans two texts."""
        positions = concat_ranges(
            lengths_to_offsets(token_ids.lengths + self.radius)[:-1], token_ids.lengths
        )
        size = len(positions) + self.radius * len(token_ids)
        inputs = np.full(size + 2 * self.radius, self.n_inputs - 1)
        cells = np.zeros(size, np.int64)
        loss_mask = np.zeros(size, bool)
        inputs[positions + self.radius] = self.inputs.take(token_ids.values)
        cells[positions], loss_mask[positions] = self.cells.take(token_ids.values), True
        return Stretch(inputs, cells, loss_mask)

    def passages(self, token_ids: Ragged, size: int) -> Ragged:
        """Split texts into passages of at most ``size`` input ids, plus context on both sides."""
        n_passages = -(-token_ids.lengths // size)
        text_starts = lengths_to_offsets(token_ids.lengths + self.radius)[:-1]
        starts = concat_ranges(text_starts, n_passages, step=size)
        lengths = ((text_starts + token_ids.lengths).repeat(n_passages) - starts).clip(
            max=size
        )
        inputs = self.stretch(token_ids).inputs
        lengths = lengths + 2 * self.radius
        return Ragged(
            inputs.astype(self.input_type)[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths),
        )

    def joined(self, passages: list[np.ndarray]) -> Stretch:
        """Concatenate serialized passages. Their margins provide context but are not predicted."""
        inputs = np.concatenate(passages).view(self.input_type).astype(np.int64)
        offsets = (
            lengths_to_offsets(list(map(len, passages))) // self.input_type.itemsize
        )
        loss_mask = np.zeros(len(inputs), bool)
        inner = slice(self.radius, -self.radius)
        loss_mask[
            concat_ranges(
                offsets[:-1] + self.radius, np.diff(offsets) - 2 * self.radius
            )
        ] = True
        return Stretch(inputs, self.cell_of_input.take(inputs[inner]), loss_mask[inner])


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A vocabulary and a network. ``state`` holds the weights and AdaGrad's gradient accumulators.

    ``counts`` is a materialized table of ``token, n`` for every token in the corpus.
    """

    design: MaskedModelConfig
    vocabulary: Vocabulary
    network: WindowNetwork
    state: np.ndarray
    counts: DataFrame

    def __getstate__(self) -> dict:
        """Exclude the ``counts`` DataFrame when pickling the model for workers."""
        return {name: value for name, value in vars(self).items() if name != "counts"}

    def token_scores(self, texts: Ragged) -> Ragged:
        """Return the log-probability of every token given its context, for each text.

        Scores of OOV tokens omit the log-count term, which ``score_documents`` adds.
        """
        return self.entry_scores(self.vocabulary.entries(texts))

    def entry_scores(self, token_ids: Ragged) -> Ragged:
        """Compute ``token_scores`` for texts that are already encoded as token ids."""
        sequence = self.vocabulary.stretch(token_ids)
        minibatches = sequence.cut(self.design.step_tokens)
        cell_log_probs = np.concatenate(
            [self.network.log_probabilities(self.state[0], b) for b in minibatches]
        )
        within_cell_log_probs = self.vocabulary.log_shares.take(token_ids.values)
        return Ragged(
            cell_log_probs[sequence.counted] + within_cell_log_probs, token_ids.offsets
        )

    def train(self, batches: Iterator[tuple]) -> Iterator[np.ndarray]:
        """Train on each shard and yield its state weighted by token count, followed by that count."""
        rows = (
            row
            for passages, shards in batches
            for row in zip(shards.to_pylist(), passages)
        )
        for _, shard_rows in groupby(rows, key=lambda row: row[0]):
            sequence = self.vocabulary.joined([passage for _, passage in shard_rows])
            weights, grad_sq_sum = state = self.state.copy()
            for minibatch in sequence.cut(self.design.step_tokens):
                gradient = self.network.gradient(weights, minibatch)
                grad_sq_sum += gradient * gradient
                weights -= self.design.learning_rate * gradient / np.sqrt(grad_sq_sum)
            yield np.append(state.astype(np.float64), 1) * sequence.counted.sum()


def fit_masked_model(
    docs: DataFrame,
    config: MaskedModelConfig = MaskedModelConfig(),
    epochs: int = 1,
    seed: int = 42,
) -> MaskedLanguageModel:
    """Count every token of every row, and train on every distinct passage once per epoch.

    The result is deterministic regardless of partitioning and task retries. The counts are an
    intermediate table, so a model fitted in a ``scratch_scope`` is only valid within that scope.
    """
    texts = docs.select(text_column())
    vocabulary, counts = _build_vocabulary(texts, config)
    grid = vocabulary.cell_counts.reshape(config.grid_side, -1)
    network = WindowNetwork(vocabulary.n_inputs, grid, config.radius, config.width)
    weights = network.initial_weights(seed)
    state = np.stack([weights, np.ones_like(weights)])
    model = MaskedLanguageModel(config, vocabulary, network, state, counts)

    n_shards = int(grid.sum()) // config.shard_tokens + 1
    round_bounds = sorted({n_shards >> shift for shift in range(64)})
    with scratch_scope(docs.sparkSession):
        passages = _shard_passages(texts, model, round_bounds)
        for round_id, (start, end) in epochs * list(
            enumerate(pairwise(round_bounds), 1)
        ):
            model = _train_round(
                passages.where(F.col("round") == round_id), model, end - start
            )
    return model


def _shard_passages(
    texts: DataFrame, model: MaskedLanguageModel, round_bounds: list[int]
) -> DataFrame:
    """Write each distinct ``passage`` with its ``shard`` to a table partitioned by ``round``."""

    def split_passages(batch: Ragged) -> Columns:
        token_ids = model.vocabulary.entries(batch)
        return [
            model.vocabulary.passages(token_ids, model.design.step_tokens).to_binary()
        ]

    passages = map_texts(texts, split_passages, "passage binary").distinct()
    sharded = passages.withColumn(
        "shard", F.pmod(F.xxhash64("passage"), F.lit(round_bounds[-1]))
    )
    round_id = F.size(
        F.filter(F.lit(round_bounds), lambda bound: bound <= F.col("shard"))
    )
    path = new_scratch_path(texts.sparkSession, "table")
    return write_table(
        sharded.withColumn("round", round_id), path, partition_by="round"
    )


def _train_round(
    passages: DataFrame, model: MaskedLanguageModel, n_shards: int
) -> MaskedLanguageModel:
    n_tasks = min(n_shards, get_shuffle_partitions(passages.sparkSession))
    partitioned = passages.select("passage", "shard").repartitionById(
        n_tasks, F.col("shard").cast("int")
    )
    sorted_passages = partitioned.sortWithinPartitions("shard", F.xxhash64("passage"))
    total = sum_over_tasks(sorted_passages, model.train, model.state.size + 1)
    if not (n_tokens := total[-1]):
        return model
    return replace(
        model, state=(total[:-1] / n_tokens).astype(np.float32).reshape(2, -1)
    )


def _build_vocabulary(
    texts: DataFrame, config: MaskedModelConfig
) -> tuple[Vocabulary, DataFrame]:
    pretokenizer = Pretokenizer()

    def count_tokens(batch: Ragged) -> Columns:
        return pretokenizer.split(batch).spellings.to_binary().value_counts().flatten()

    partial_counts = map_texts(texts, count_tokens, "token binary, n bigint")
    counts, (n_total,) = materialize_with_metrics(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n")),
        F.coalesce(F.sum("n"), F.lit(0)),
    )
    eligible = counts.where(F.length("token") <= _MAX_TOKEN_BYTES)
    top_tokens = (
        eligible.orderBy(F.desc("n"), "token").limit(config.vocabulary_size).toArrow()
    )
    # Add one to the OOV count so that unseen tokens have a nonzero probability.
    vocab_counts = top_tokens["n"].to_numpy()
    counts_with_oov = np.append(vocab_counts, n_total - vocab_counts.sum() + 1)
    return (
        Vocabulary(top_tokens["token"].combine_chunks(), counts_with_oov, config),
        counts,
    )


def score_documents(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, log_likelihood, perplexity`` for every row.

    High perplexity indicates text unlike the corpus; very low perplexity indicates repetitive text.
    A null or empty text has no tokens, a log-likelihood of 0 and a perplexity of 1.
    """

    def score_batch(texts: Ragged) -> pa.Array:
        pretokens = model.vocabulary.splitter.split(texts)
        token_ids = model.vocabulary.entries_of(pretokens)
        scores = model.entry_scores(token_ids)
        oov_counts = model.vocabulary.tail_uses(pretokens, token_ids)
        return to_struct_array(
            n_tokens=scores.lengths, base=scores.sums(), tail=oov_counts
        )

    schema = "n_tokens bigint, base double, tail array<struct<token: binary, n_uses: bigint>>"
    scored = docs.select(
        "doc_id", make_batched_udf(score_batch, schema)(text_column()).alias("scored")
    )
    # Ids may be null or duplicated, so use a surrogate key, materialized to be stable across retries.
    row_id = F.monotonically_increasing_id().alias("serial")
    rows = materialize(scored.select("doc_id", "scored.*", row_id))
    log_likelihood = F.col("base") + F.coalesce("log_counts", F.lit(0.0))
    perplexity = F.exp(-F.col("log_likelihood") / F.greatest("n_tokens", F.lit(1)))
    return (
        rows.join(_tail_log_counts(rows, model.counts), "serial", "left")
        .select("doc_id", "n_tokens", log_likelihood.alias("log_likelihood"))
        .withColumn("perplexity", perplexity)
    )


def _tail_log_counts(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Return ``serial, log_counts``: the sum of the log corpus counts of each row's OOV tokens."""
    # Tokens seen once contribute log 1 = 0 and can be skipped. Unseen tokens are treated the same.
    recurring = counts.where(F.col("n") > 1)
    # Tokens that are OOV because of their length can be very frequent and skew the join.
    hot_tokens = HotKeys.from_counts(
        recurring.withColumnRenamed("n", "n_rows"), ["token"]
    )
    return (
        hot_tokens.lookup(rows.select("serial", F.inline("tail")), recurring)
        .groupBy("serial")
        .agg(F.sum(F.col("n_uses") * F.log("n")).alias("log_counts"))
    )
