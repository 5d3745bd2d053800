"""Length-limited canonical Huffman coding, vectorized over batches of sequences."""

from dataclasses import dataclass

import numpy as np

from tagloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets

# A code plus its bit offset within a byte must fit in the decoder's 32-bit window.
MAX_CODE_BITS = 24

_BLOCKS_PER_BATCH = 2048


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` with package-merge. Unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"cannot code {len(used_ids)} ids with a limit of {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    packages = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        n_leaves = is_leaf[:n_selected].sum()
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class EncodedSequences:
    """The id count, payload bytes and block start offsets (in bits) of each encoded sequence."""

    n_ids: np.ndarray
    payloads: Ragged
    checkpoints: Ragged


class HuffmanCode:
    """A canonical Huffman code with the given ``lengths``, ordered by length and then by id."""

    def __init__(self, lengths: np.ndarray, ids_per_block: int):
        self.lengths = lengths
        self.block_ids = ids_per_block
        self.table_bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        sorted_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        n_entries = 1 << (self.table_bits - lengths[sorted_ids].astype(np.int64))
        # Codes are left-aligned in 64 bits. The lookup table maps a stream's next bits to an id.
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[sorted_ids] = lengths_to_offsets(n_entries)[:-1].view(np.uint64) << (
            64 - self.table_bits
        )
        self.table = np.repeat(sorted_ids.astype(np.int32), n_entries)

    def encode(self, ids: Ragged) -> EncodedSequences:
        """Encode each sequence, most significant bit first, and pad it to a byte boundary."""
        symbols = ids.values.astype(np.intp)
        unpadded_offsets = lengths_to_offsets(self.lengths[symbols])
        bit_offsets = unpadded_offsets[ids.offsets]
        byte_offsets = lengths_to_offsets((np.diff(bit_offsets) + 7) >> 3)
        bit_positions = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_offsets - bit_offsets)[:-1], ids.lengths
        )

        # Codes that start in the same 32-bit word are ORed together and may spill into the next.
        word_indices = bit_positions >> 5
        run_starts = run_offsets(word_indices)[:-1]
        shifted = self.codes[symbols] >> (bit_positions & 31).view(np.uint64)
        combined = np.bitwise_or.reduceat(shifted, run_starts)
        stream = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        stream[word_indices[run_starts]] = combined >> 32
        stream[word_indices[run_starts] + 1] |= combined.astype(np.uint32)
        payloads = Ragged(
            stream.astype(">u4").view(np.uint8)[: byte_offsets[-1]], byte_offsets
        )

        n_blocks = self.count_blocks(ids.lengths)
        block_bit_offsets = unpadded_offsets[
            concat_ranges(ids.starts, n_blocks, step=self.block_ids)
        ]
        checkpoints = block_bit_offsets - np.repeat(bit_offsets[:-1], n_blocks)
        return EncodedSequences(
            ids.lengths, payloads, Ragged(checkpoints, lengths_to_offsets(n_blocks))
        )

    def decode(self, encoded: EncodedSequences) -> Ragged:
        """Decode each sequence to its ids.

        Blocks are independent, so each vectorized table lookup advances thousands of them by one id.
        """
        offsets = lengths_to_offsets(encoded.n_ids)
        sequence_indices = encoded.checkpoints.owners()
        block_bit_offsets = (
            encoded.checkpoints.values + 8 * encoded.payloads.starts[sequence_indices]
        )
        block_starts = concat_ranges(
            offsets[:-1], encoded.checkpoints.lengths, step=self.block_ids
        )
        block_sizes = np.minimum(
            offsets[sequence_indices + 1] - block_starts, self.block_ids
        )
        padded = np.concatenate([encoded.payloads.values, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )

        ids = np.empty(offsets[-1], np.int32)
        spare_bits = 32 - self.table_bits
        mask = 2**self.table_bits - 1
        longest_first = np.argsort(-block_sizes, kind="stable")
        for batch_start in range(0, len(block_sizes), _BLOCKS_PER_BATCH):
            blocks = longest_first[batch_start : batch_start + _BLOCKS_PER_BATCH]
            bit_positions = block_bit_offsets[blocks]
            output_starts = block_starts[blocks]
            active_counts = np.searchsorted(
                -block_sizes[blocks], -np.arange(block_sizes[blocks[0]])
            )
            for step, n_active in enumerate(active_counts.tolist()):
                bit_positions = bit_positions[:n_active]
                symbols = self.table[
                    windows[bit_positions >> 3] >> (spare_bits - (bit_positions & 7))
                    & mask
                ]
                ids[output_starts[:n_active] + step] = symbols
                bit_positions += self.lengths.take(symbols)
        return Ragged(ids, offsets)

    def count_blocks(self, n_ids: np.ndarray) -> np.ndarray:
        """Return the number of blocks needed for each sequence length."""
        return -(-n_ids // self.block_ids)
