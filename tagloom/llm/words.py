"""Word tokenization and hashing for batches of UTF-8 texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tagloom.llm.ragged import Ragged, lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedBatch:
    """The bytes of each word, and the words' start offsets within the batch, grouped by text."""

    spellings: Ragged
    positions: Ragged

    def by_text(self, values: np.ndarray) -> Ragged:
        """Group per-word values by text."""
        return Ragged(values, self.positions.offsets)

    def hashes(self) -> Ragged:
        """Return the 64-bit hash of each word, grouped by text."""
        encoded = self.spellings.to_binary().dictionary_encode()
        return self.by_text(
            hash_strings(encoded.dictionary).take(encoded.indices.to_numpy())
        )


def split_words(texts: Ragged, separators: bytes, fold_case: bool) -> TokenizedBatch:
    """Split texts into words on ASCII ``separators``. ``fold_case`` lowercases only A-Z."""
    raw = texts.values.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = raw.translate(
        bytes(range(256)).lower() if fold_case else None, separators
    )
    return TokenizedBatch(
        Ragged(
            np.frombuffer(word_bytes, np.uint8), lengths_to_offsets(ends - starts + 1)
        ),
        Ragged(starts, np.searchsorted(starts, texts.offsets)),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of unsigned 64-bit integers."""
    return mix64(first * GOLDEN_RATIO_64 + second)


def _read_uint64_at(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[positions]


def prefix_to_uint64(strings: Ragged, n: int) -> np.ndarray:
    """Pack the first ``n`` bytes (at most 8) of each string into a uint64; 0 if it is shorter."""
    prefixes = _read_uint64_at(strings.values, strings.starts) & _LOW_BYTE_MASKS[n]
    return prefixes * (strings.lengths >= n)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each byte string."""
    hashes = map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(strings))
