"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagloom.sources import files

RATINGS_SCHEMA = (
    "user_id bigint, item_id bigint, rating double, ts bigint, load_date date"
)
TAG_EVENTS_SCHEMA = (
    "user_id bigint, item_id bigint, tag string, ts bigint, load_date date"
)
LINE_ARCHIVE_SCHEMA = "line_id bigint, file_name string, line string"

TABLE_SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "tag_events": TAG_EVENTS_SCHEMA,
    "rating_lines": LINE_ARCHIVE_SCHEMA,
    "tag_lines": LINE_ARCHIVE_SCHEMA,
    "grid_lines": LINE_ARCHIVE_SCHEMA,
    "tag_links": "tag_a string, tag_b string, sim double",
    "tag_synonyms": "tag string, preferred_tag string",
    "stop_words": "word string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string."""
    return StructType.fromDDL(schema).fieldNames()


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    fields = StructType.fromDDL(schema)
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(*null_columns).limit(0)
