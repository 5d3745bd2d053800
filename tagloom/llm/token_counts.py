"""Count BPE tokens with merges vectorized across all pre-tokens of a batch.

The distinct pre-tokens are stored in one ragged array of symbols. In each round, every sequence
merges all occurrences of its lowest-ranked pair. A sequence with no ranked pair is removed from the
array, and its remaining length is its token count. No shuffle is required.
"""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.pretokens import MemoCache, Pretokenizer
from tagloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from tagloom.llm.tasks import make_batched_udf, text_column
from tagloom.llm.vocabularies import BYTE_CHARACTERS, TokenizerFile


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library does. A special token's string counts as one."""

    def __init__(self, tokenizer: TokenizerFile):
        ids = tokenizer.ids
        merges = [
            (ids[left], ids[right], ids[left + right])
            for left, right in tokenizer.merges
        ]
        left_ids, right_ids, self.merged = np.array(merges, np.int64).reshape(-1, 3).T
        last_rank = np.full(tokenizer.n_ids, -1)
        np.maximum.at(last_rank, self.merged, np.arange(len(merges)))
        if (
            np.maximum(last_rank[left_ids], last_rank[right_ids])
            > np.arange(len(merges))
        ).any():
            raise ValueError("a merge is ranked before one that makes a part of it")
        self.pairs = pd.Index(left_ids << 32 | right_ids)
        self.unranked = len(merges)
        self.byte_ids = np.array([ids[character] for character in BYTE_CHARACTERS])
        self.can_join = np.zeros((256, 256), bool)
        for boundary_pair in {(left[-1], right[0]) for left, right in tokenizer.merges}:
            self.can_join[tuple(map(BYTE_CHARACTERS.index, boundary_pair))] = True
        self.specials = pa.array(list(tokenizer.specials), pa.binary())
        self.splitter = Pretokenizer(list(tokenizer.specials))
        self.memo = MemoCache(self._count_pretokens)

    def count(self, texts: Ragged) -> pa.Array:
        """Return the number of tokens in each text."""
        pretokens = self.splitter.split(texts)
        counts, indices = self.memo.lookup(pretokens.spellings.to_binary())
        return pa.array(pretokens.by_text(counts.to_numpy()[indices]).sums())

    def _count_pretokens(self, pretokens: pa.Array) -> pa.Array:
        sequences = Ragged.from_arrow(pretokens)
        # Split at boundaries no merge can cross, so very long pre-tokens need fewer rounds.
        data = sequences.values
        is_boundary = np.ones(len(sequences.values) + 1, bool)
        is_boundary[1:-1] = ~self.can_join[data[:-1], data[1:]]
        is_boundary[sequences.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segment_counts = self._surviving(Ragged(self.byte_ids[data], boundaries))
        counts = Ragged(
            segment_counts, np.searchsorted(boundaries, sequences.offsets)
        ).sums()
        return pc.if_else(pc.is_in(pretokens, self.specials), 1, counts)

    def _surviving(self, symbols: Ragged) -> np.ndarray:
        """Return the length of each non-empty sequence after applying all possible merges."""
        counts = symbols.lengths
        active = np.arange(len(symbols))
        ranks = self._ranks_at(symbols.values, np.arange(len(symbols.values)))
        while len(active):
            ranks[symbols.ends - 1] = self.unranked
            min_ranks = np.minimum.reduceat(ranks, symbols.starts)
            can_merge = min_ranks < self.unranked
            lengths = symbols.lengths
            counts[active] = lengths

            keep_mask = np.repeat(can_merge, lengths)
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == min_ranks.repeat(lengths)))
            )
            symbols.values[merge_idx] = self.merged[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False

            keep_idx = np.flatnonzero(keep_mask)
            new_lengths = np.diff(np.searchsorted(keep_idx, symbols.offsets))[can_merge]
            symbols = Ragged(symbols.values[keep_idx], lengths_to_offsets(new_lengths))
            ranks, active = ranks[keep_idx], active[can_merge]
            new_symbol_idx = np.searchsorted(keep_idx, merge_idx)
            stale_idx = np.concatenate([new_symbol_idx - 1, new_symbol_idx]).clip(min=0)
            ranks[stale_idx] = self._ranks_at(symbols.values, stale_idx)
        return counts

    def _ranks_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the merge rank of the pair starting at each position."""
        pairs = symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        ranks = self.pairs.get_indexer(pairs)
        return np.where(ranks < 0, self.unranked, ranks)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third and so on of the pairs at consecutive positions, as in ``aaaa``."""
    runs = run_offsets(positions - np.arange(len(positions)))
    return positions[concat_ranges(runs[:-1], (np.diff(runs) + 1) // 2, step=2)]


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` per row. Both counts are 0 for a null or empty text."""
    count_udf = make_batched_udf(
        TokenCounter(TokenizerFile.read(tokenizer_file)).count, "bigint"
    )
    n_bytes = F.octet_length(text_column()).cast("bigint")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), count_udf(text_column()).alias("n_tokens")
    )
