"""Split raw rating files into train, test and optional validation partitions."""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.hashing import DEFAULT_SEED
from tagloom.operators.ratings import (
    DEFAULT_SPLIT_WEIGHTS,
    normalize_split_weights,
    random_split,
)
from tagloom.sources import files
from tagloom.sources.lines import read_lines


def split_rating_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    shares: Sequence[float] = DEFAULT_SPLIT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write every line, unparsed, to ``lines/split=train`` or ``lines/split=test``.

    With three ``shares``, the second goes to ``lines/split=validation``. The split is deterministic
    for the same lines and seed, regardless of file layout or line order. A single write overwrites
    all partitions, so they always come from the same run. ``summary.json`` is empty until that
    write completes, then records the seed and each split's fraction and line count. Returns the
    written ``line, split`` rows.
    """
    fractions = normalize_split_weights(shares)
    lines_dir = files.join(output_dir, "lines")
    summary_path = files.join(output_dir, "summary.json")
    split_df = random_split(read_lines(spark, input_path).select("line"), shares, seed)
    line_counts = Observation()
    split_df = split_df.observe(
        line_counts,
        *(F.count_if(split_df.split == name).alias(name) for name in fractions),
    )

    files.write_note(spark, summary_path, "")
    writer = split_df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("split").text(lines_dir)
    for split_name in fractions:
        files.make_folder(spark, _split_partition_path(lines_dir, split_name))
    summary = {"seed": seed, "shares": fractions, "n_lines": line_counts.get}
    files.write_note(spark, summary_path, json.dumps(summary, indent=2))

    def read_split(split_name: str) -> DataFrame:
        lines = spark.read.text(_split_partition_path(lines_dir, split_name))
        return lines.select("value", F.lit(split_name)).toDF("line", "split")

    return reduce(DataFrame.union, map(read_split, fractions))


def _split_partition_path(lines_dir: str, split_name: str) -> str:
    return files.join(lines_dir, f"split={split_name}")
