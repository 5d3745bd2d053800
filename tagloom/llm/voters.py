"""Cheap, noisy labeling functions for detecting abusive text."""

import numpy as np
import pyarrow.compute as pc

from tagloom.llm.filters import BloomFilter
from tagloom.llm.lexicons import extract_word_terms, words_to_terms
from tagloom.llm.ragged import Ragged
from tagloom.llm.words import mix64

# Abusive English words by category. Each list is one labeling function.
WORD_LISTS = {
    "insults": "idiot idiots moron morons imbecile cretin fool loser losers jerk clown creep freak",
    "contempt": "stupid dumb pathetic worthless useless disgusting vile ugly brainless ignorant",
    "dehumanising": "scum scumbag trash garbage filth vermin parasite parasites subhuman",
    "profanity": "fuck fucking fucker shit bullshit asshole bitch bastard crap prick",
}

# Regexes for abusive phrases and writing styles. Each pattern is one labeling function.
PATTERNS = {
    "attack": r"(?i)\byou(?: are|'re)? (?:an? |so |such an? )?(?:idiot|moron|loser|stupid|dumb)",
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b|\bhope you die\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|nobody likes you|i hate you)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*!1]tch|a[*$]{2}hole)",
    "shouting": r"(?:[A-Z]{3,} ){2}[A-Z]{3,}!",
}

# A lexicon votes if it matches at least this percentage of a text's words. The learned lexicon is
# hash-partitioned into several such labeling functions, and also votes as a whole at each
# (hit count, percentage) threshold.
_VOTING_DENSITY, _LEARNED_PARTS = 0.1, 4
_LEARNED_TERM_THRESHOLDS = ((8, 0.2), (4, 0.4), (2, 0.8))

LABELING_FUNCTIONS = (
    *WORD_LISTS,
    *(f"learned_part_{part}" for part in range(_LEARNED_PARTS)),
    *(f"learned_at_{density}%" for _, density in _LEARNED_TERM_THRESHOLDS),
    *PATTERNS,
)

# Lower bound on the density denominator, so that one hit does not dominate a short text.
MIN_WORDS = 50


def apply_labeling_functions(texts: Ragged, lexicon_filter: BloomFilter) -> np.ndarray:
    """Return a 0/1 vote matrix with a row per text and a column per ``LABELING_FUNCTIONS`` entry.

    Learned terms are looked up in a bounded-size Bloom filter that covers the whole lexicon. Its
    false positives add labeling noise, which the label model estimates like any other error.
    """
    words, terms = extract_word_terms(texts)
    word_idx, term_type_idx = np.nonzero(lexicon_filter.may_hold(terms) & (terms != 0))
    partition_masks = np.zeros((_LEARNED_PARTS, len(terms)), bool)
    partition_masks[
        mix64(terms[word_idx, term_type_idx].view(np.uint64)) % _LEARNED_PARTS, word_idx
    ] = True
    builtin_masks = [
        np.isin(terms[:, -1], words_to_terms(word_list.split()))
        for word_list in WORD_LISTS.values()
    ]
    lexicon_masks = np.vstack(
        [builtin_masks, partition_masks, partition_masks.any(axis=0)]
    )

    hits = words.where(lexicon_masks.any(axis=0).take(words.values))
    n_hits = np.array(
        [Ragged(mask[hits.values], hits.offsets).sums() for mask in lexicon_masks]
    )
    density = 100 * n_hits / words.lengths.clip(min=MIN_WORDS)
    votes = list(density[:-1] >= _VOTING_DENSITY)
    votes += [
        (n_hits[-1] >= min_hits) & (density[-1] >= min_density)
        for min_hits, min_density in _LEARNED_TERM_THRESHOLDS
    ]
    votes += [
        pc.match_substring_regex(texts.to_binary(), pattern)
        for pattern in PATTERNS.values()
    ]
    return np.column_stack(votes).astype(np.int64)
