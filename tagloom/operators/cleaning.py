"""Normalize free-text tags into the terms used by downstream operators.

Every step preserves the event's other columns and supports both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.text import is_ascii_character, lower_case, tokens

MAX_PHRASE_TOKENS = 3
MAX_LITERAL_STOP_WORDS = 5000

# Terms that carry no information about a film, dropped in addition to the caller's stop words.
CATALOGUE_STOP_TERMS = "'' 100 250 300 based best book dvd dvds film films good less movie title top".split()


def lowercase_tags(events: DataFrame) -> DataFrame:
    """Drop events with a null ``item_id`` or ``tag``, and lowercase the remaining tags."""
    valid_events = events.where(F.isnotnull("item_id") & F.isnotnull("tag"))
    return valid_events.withColumn("tag", lower_case("tag"))


def tokenize_tags(events: DataFrame) -> DataFrame:
    """Lowercase each tag and add its ``tokens``."""
    return lowercase_tags(events).withColumn("tokens", tokens("tag"))


def extract_terms(
    events: DataFrame, max_phrase_tokens: int = MAX_PHRASE_TOKENS
) -> DataFrame:
    """Explode events into one row per term, replacing ``tag`` with the term.

    A short tag is treated as a name or phrase and kept as one term, flagged by ``is_whole``. A longer
    tag is treated as a sentence and split into tokens. ``term_pos`` is the term's index in its event.
    """
    phrase = F.array_join("tokens", " ")
    terms = F.when(F.col("is_whole"), F.array(phrase)).otherwise(F.col("tokens"))
    return (
        tokenize_tags(events)
        .drop("tag")
        .withColumn("is_whole", F.size("tokens").between(1, max_phrase_tokens))
        .select("*", F.posexplode(terms).alias("term_pos", "tag"))
        .drop("tokens")
    )


def mark_stop_terms(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``is_stop``: whether the entire term matches a stop ``word`` or a built-in stop term.

    Stop lists of up to ``MAX_LITERAL_STOP_WORDS`` entries are inlined as literals to avoid a join.
    """
    is_built_in = is_ascii_character("tag") | F.col("tag").isin(CATALOGUE_STOP_TERMS)
    stop_words = stop_words.select("word").dropna()
    words = [row.word for row in stop_words.take(MAX_LITERAL_STOP_WORDS + 1)]
    if len(words) <= MAX_LITERAL_STOP_WORDS:
        return terms.withColumn("is_stop", is_built_in | F.col("tag").isin(words))
    joined = terms.join(stop_words.distinct(), F.col("tag") == F.col("word"), "left")
    return joined.withColumn("is_stop", is_built_in | F.isnotnull("word")).drop("word")


def remove_stop_terms(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Filter out stop terms. Stop words within a phrase are preserved."""
    return mark_stop_terms(terms, stop_words).where(~F.col("is_stop")).drop("is_stop")


def clean_tags(
    events: DataFrame, stop_words: DataFrame, max_phrase_tokens: int = MAX_PHRASE_TOKENS
) -> DataFrame:
    """Return one row per term occurrence, excluding stop terms and keeping duplicates."""
    return remove_stop_terms(extract_terms(events, max_phrase_tokens), stop_words)


def count_stop_term_hits(events: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count the occurrences that ``clean_tags`` drops for each stop term."""
    return (
        mark_stop_terms(extract_terms(events), stop_words)
        .where("is_stop")
        .groupBy(F.col("tag").alias("term"))
        .agg(
            F.count("*").alias("n_dropped"),
            F.count_if("is_whole").alias("n_whole"),
            F.count_distinct("item_id").alias("n_items"),
        )
    )
