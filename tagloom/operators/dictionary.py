"""Dictionary encoding of tags as dense integer ids, for consumers that cannot handle strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.ranking import add_row_numbers
from tagloom.operators.skew import lookup_columns


def build_dictionary(tags: DataFrame, first_id: int = 0) -> DataFrame:
    """Assign sequential ids to the distinct tags, in code-point order for reproducibility."""
    return add_row_numbers(tags.select("tag").distinct(), ["tag"], "tag_id", first_id)


def _entries(dictionary: DataFrame, tag_alias: str, id_alias: str) -> DataFrame:
    return dictionary.select(
        F.col("tag").alias(tag_alias), F.col("tag_id").alias(id_alias)
    )


def encode_edges(edges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Encode ``src, dst, sim`` edges as ``src_id, dst_id, sim``."""
    id_lookups = {end: _entries(dictionary, end, f"{end}_id") for end in ("src", "dst")}
    return lookup_columns(edges, id_lookups).select("src_id", "dst_id", "sim")


def encode_clusters(mapping: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Encode a ``tag, canonical_tag`` mapping as one ``canonical_id, member_ids`` row per cluster."""
    return (
        mapping.join(dictionary, "tag")
        .groupBy("canonical_tag")
        .agg(F.sort_array(F.collect_list("tag_id")).alias("member_ids"))
        .join(_entries(dictionary, "canonical_tag", "canonical_id"), "canonical_tag")
        .select("canonical_id", "member_ids")
    )


def decode_clusters(clusters: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Explode encoded clusters into one row per member, with member and canonical ids and tags."""
    return (
        clusters.join(
            _entries(dictionary, "canonical_tag", "canonical_id"), "canonical_id"
        )
        .withColumn("tag_id", F.explode("member_ids"))
        .join(dictionary, "tag_id")
        .select("tag_id", "tag", "canonical_id", "canonical_tag")
    )
