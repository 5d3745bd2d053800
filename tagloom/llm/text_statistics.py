"""Word, character and repetition counts for a text, using only built-in Spark functions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

REPEAT_WORDS = 5

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"

# Most characters are in none of the three classes above, so they are stripped once before counting.
_PLAIN_TEXT_PATTERN = r"[a-z ]+"

_POSITION_BITS = 31


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the whole text, with words delimited by ASCII whitespace.

    ==================  ===================================================================
    ``n_words``         words
    ``word_chars``      code points in words
    ``n_symbols``       characters in ``#*$%&|<>``
    ``n_capitals``      uppercase letters
    ``n_non_letters``   characters in words that are neither letters nor combining marks
    ``n_lines``         lines, split on line feeds, that contain a word
    ``n_dup_lines``     those lines that duplicate an earlier line
    ``n_repeat_words``  words in any repeated 5-gram, including its first occurrence
    ==================  ===================================================================

    All counts are 0 for a null or empty text. Takes ``O(n log n)`` time for ``n`` words.
    """
    text = F.coalesce(text, F.lit(""))

    def compute_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        special_chars = parts["marks"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(special_chars, F.lit(_SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(special_chars, F.lit(_UPPERCASE_PATTERN)),
            "n_non_letters": F.regexp_count(special_chars, F.lit(_NON_LETTER_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    normalized = F.regexp_replace(text, r"[\x09-\x0D]", " ")
    text_parts = F.struct(
        F.array_remove(F.split(normalized, " "), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_replace(text, _PLAIN_TEXT_PATTERN, "").alias("marks"),
    )
    return _let(text_parts, compute_counts)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark could inline an alias into a per-word loop."""
    return F.transform(F.array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, building strings only for n-grams that share a hash."""

    def to_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        ngram = F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WORDS))
        return F.struct(ngram.alias("run"), start.alias("start"))

    keys = _let(
        F.transform(words, lambda word: F.hash(word).cast("bigint")), _ngram_keys
    )
    candidates = _keep_duplicates(keys, lambda key: F.shiftright(key, _POSITION_BITS))
    repeated = _keep_duplicates(
        F.transform(candidates, to_ngram), lambda ngram: ngram["run"]
    )
    return _let(F.sort_array(repeated["start"]), _count_covered_words)


def _ngram_keys(hashes: Column) -> Column:
    """Return a key per n-gram, with its hash in the high bits and its position in the low bits."""

    def pack_key(last_hash: Column, index: Column) -> Column:
        shifted = (
            F.shiftleft(hashes[index + n], n + 1) for n in range(REPEAT_WORDS - 1)
        )
        return (
            F.shiftleft(
                reduce(lambda a, b: a.bitwiseXOR(b), shifted, last_hash), _POSITION_BITS
            )
            + index
        )

    return F.transform(F.slice(hashes, REPEAT_WORDS, F.size(hashes)), pack_key)


def _keep_duplicates(values: Column, key_func: Callable[[Column], Column]) -> Column:
    """Keep the values whose key occurs more than once. Values must sort primarily by that key."""

    def filter_sorted(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_key, next_key = (
                key_func(F.get(sorted_values, index + step)) for step in (-1, 1)
            )
            return (key_func(value) == prev_key) | (key_func(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return _let(F.sort_array(values), filter_sorted)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlaps once."""
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WORDS)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, n: acc + n)
