"""Read and write raw text files as rows of ``file_name`` and ``line``.

A source file is either a plain file or a ``file_name=<name>`` directory of part files. The latter
lets multiple tasks write one large file in parallel.
"""

import re

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.sources import files
from tagloom.tuning import get_shuffle_partitions

_FILE_NAME_PARTITION_PREFIX = "file_name="

# Metadata and staging paths that Spark and Hadoop writers create alongside data files.
_METADATA_PATH_PATTERN = re.compile(
    r"/(_SUCCESS|_temporary|_spark_metadata|\.spark-staging-[^/]+|\.[^/]+\.crc)$"
)

# Adjustments to Spark's English stop words: add the fragments left by tokenizing contractions, and
# remove the modal verbs that should be kept as terms.
_CONTRACTION_PARTS = (
    "ain aren couldn didn doesn hadn hasn haven isn ll ma mightn mustn needn re shan shouldn ve "
    "wasn weren won wouldn"
).split()
_MEANINGFUL_MODALS = "cannot could ought would".split()


def _extract_source_file_name(uri: Column) -> Column:
    parent_dir = F.substring_index(F.substring_index(uri, "/", -2), "/", 1)
    partition_value = F.when(
        parent_dir.startswith(_FILE_NAME_PARTITION_PREFIX),
        F.substr(parent_dir, F.lit(len(_FILE_NAME_PARTITION_PREFIX) + 1)),
    )
    return _decode_uri(
        F.coalesce(partition_value, F.substring_index(uri, "/", -1))
    ).alias("file_name")


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def get_input_folder() -> Column:
    """Return an expression for the parent directory of each row's input file."""
    return _decode_uri(F.regexp_replace("_metadata.file_path", "/[^/]+$", "")).alias(
        "folder"
    )


def add_source_file_name(text_df: DataFrame) -> DataFrame:
    """Add the source file name to each line of a batch or streaming text scan."""
    return text_df.select(
        _extract_source_file_name(F.col("_metadata.file_path")),
        F.col("value").alias("line"),
    )


def require_no_hidden_paths(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if the input has a non-metadata path that Spark would silently skip."""
    for hidden_path in files.find_hidden_paths(spark, path):
        if not _METADATA_PATH_PATTERN.search(hidden_path):
            raise ValueError(
                f"Spark cannot read {hidden_path}: rename it to start with neither _ nor ."
            )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a text file, or of all files under a directory."""
    require_no_hidden_paths(spark, path)
    return add_source_file_name(spark.read.text(path, recursiveFileLookup=True))


def read_source_file_names(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of every file under a path, including empty files."""
    uris = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    uris_df = spark.createDataFrame(pa.table({"uri": pa.array(uris, pa.string())}))
    return uris_df.select(_extract_source_file_name(F.col("uri"))).distinct()


def restore_files(archive: DataFrame, folder: str, mode: str = "append") -> str:
    """Restore the original text files from an archive table of ``line_id, file_name, line``."""
    (
        archive.repartitionByRange(
            get_shuffle_partitions(archive.sparkSession), "file_name", "line_id"
        )
        .sortWithinPartitions("file_name", "line_id")
        .select("file_name", "line")
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy("file_name")
        .text(folder)
    )
    return folder


def read_stop_words(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a stop list with one ``word`` per line, defaulting to a standard English list."""
    if path:
        return spark.read.text(path).select(F.trim("value").alias("word"))
    words = set(StopWordsRemover.loadDefaultStopWords("english"))
    words = words.union(_CONTRACTION_PARTS).difference(_MEANINGFUL_MODALS)
    return spark.range(1).select(F.explode(F.lit(sorted(words))).alias("word"))
