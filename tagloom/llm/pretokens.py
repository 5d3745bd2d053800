"""Pre-tokenization for byte-level tokenizers, and a cache for per-pre-token results."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from tagloom.llm.ragged import Ragged, concat_ranges

# The pre-tokens of a text are the matches of this pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Only the first four Unicode planes contain letters, numbers or whitespace.
_N_CODE_POINTS = 4 * 2**16


def _build_character_classes() -> np.ndarray:
    """Classify every code point, using the same Unicode version as the tokenizer libraries."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, _N_CODE_POINTS)]))
    classes = np.full(_N_CODE_POINTS, _OTHER, np.uint8)
    for char_class, negated_pattern in {
        _LETTER: r"\P{L}+",
        _NUMBER: r"\P{N}+",
        _SPACE: r"\S+",
    }.items():
        filter_chars = normalizers.Replace(Regex(negated_pattern), "").normalize_str
        for start in range(0, len(all_chars), 2**16):
            classes[
                list(map(ord, filter_chars(all_chars[start : start + 2**16])))
            ] = char_class
    return classes


@dataclass(frozen=True)
class Pretokens:
    """A batch of pre-tokens: their bytes, whether each has letters, and per-text offsets."""

    spellings: Ragged
    has_letters: np.ndarray
    offsets: np.ndarray

    def by_text(self, values: np.ndarray) -> Ragged:
        """Group per-pre-token values by text."""
        return Ragged(values, self.offsets)

    def joined_by_text(self, sequences: Ragged) -> Ragged:
        """Concatenate per-pre-token sequences into one sequence per text."""
        return Ragged(sequences.values, sequences.offsets[self.offsets])


class Pretokenizer:
    """Vectorized implementation of ``SPLIT_PATTERN``, based on the classes of adjacent characters.

    Each special token is a single pre-token, and the text on either side is split independently.
    """

    def __init__(self, special_tokens: Sequence[bytes] = ()):
        self.kinds = _build_character_classes()
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.specials = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )

    def split(self, texts: Ragged) -> Pretokens:
        data = texts.values
        classes = self._byte_kinds(data)
        special_starts, special_ends = self._find_specials(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.offsets] = is_boundary[special_starts] = is_boundary[
            special_ends
        ] = True

        # A change of character class starts a pre-token, but a plain space attaches to what follows.
        is_start = is_boundary.copy()
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))

        # Split off the last character (up to three bytes) of a whitespace run if more text follows.
        is_space = classes == _SPACE
        last_spaces = (
            np.flatnonzero(
                is_space[:-2] & is_space[1:-1] & ~is_space[2:] & ~is_boundary[2:-1]
            )
            + 1
        )
        for _ in range(2):
            last_spaces -= data[last_spaces] >> 6 == 0b10
        is_start[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[data[matches + offset] == letter]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        is_start[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        token_offsets = np.flatnonzero(is_start)
        has_letters = classes[token_offsets[1:] - 1] == _LETTER
        return Pretokens(
            Ragged(data, token_offsets),
            has_letters,
            np.searchsorted(token_offsets, texts.offsets),
        )

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the UTF-8 character it belongs to."""
        ascii_classes = self.kinds[:128].tobytes() + bytes([_OTHER] * 128)
        classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
        lead_indices = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_indices] >= 0xE0) + (data[lead_indices] >= 0xF0)
        for width in (2, 3, 4):
            starts = lead_indices[
                (widths == width) & (lead_indices + width <= len(data))
            ]
            code_points = data[starts].astype(np.int32) & (0x7F >> width)
            for offset in range(1, width):
                code_points = code_points << 6 | data[starts + offset] & 0x3F
            classes[starts + np.arange(width)[:, None]] = self.kinds.take(
                code_points, mode="clip"
            )
        return classes

    def _find_specials(self, texts: Ragged) -> np.ndarray:
        spans = []
        if self.specials:
            raw = texts.values.tobytes()
            for start, end in pairwise(texts.offsets.tolist()):
                spans += [
                    match.span() for match in self.specials.finditer(raw, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2).T


class MemoCache:
    """Memoizes one value per distinct byte string. Cleared when it exceeds ``max_bytes``."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 48 * 2**20
    ):
        self.compute = compute
        self.max_bytes = max_bytes
        self.keys = pa.array([], pa.binary())
        self.values: pa.Array | None = None

    def lookup(self, strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values of the distinct strings, and each input string's index into them."""
        encoded = strings.dictionary_encode()
        distinct = encoded.dictionary
        # Build the hash table on the batch and probe it with the cache keys, to keep the table small.
        batch_indices = pc.index_in(self.keys, value_set=distinct)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.keys) + np.arange(len(misses))
        new_keys = distinct.take(misses)
        new_values = self.compute(new_keys)
        keys = pa.concat_arrays([self.keys, new_keys])
        values = (
            pa.concat_arrays([self.values, new_values])
            if len(self.keys)
            else new_values
        )
        if keys.nbytes + values.nbytes <= self.max_bytes:
            self.keys, self.values = keys, values
        else:
            self.keys, self.values = pa.array([], pa.binary()), None
        return values.take(cache_indices), encoded.indices.to_numpy()

    def sequences(self, pretokens: Pretokens) -> Ragged:
        """Look up a list value for each pre-token and concatenate the lists per text."""
        lists, indices = self.lookup(pretokens.spellings.to_binary())
        return pretokens.joined_by_text(Ragged.from_arrow(lists).take(indices))
