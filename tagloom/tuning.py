"""Session settings that control partitioning and task sizes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default value."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Skew threshold: a key with more rows than this is never shuffled to a single task.
HOT_KEY_ROWS = IntSetting("spark.tagloom.hotKeyRows", 50_000)

# Maximum number of hot keys to broadcast. A longer list is materialized and joined instead.
MAX_HOT_KEYS = IntSetting("spark.tagloom.maxHotKeys", 100_000)

# Maximum measured size, in bytes, of a table that is broadcast.
BROADCAST_BYTES = IntSetting("spark.tagloom.broadcastBytes", 64 * 2**20)

# Rows from each side in one tile of a many-to-many join.
TILE_ROWS = IntSetting("spark.tagloom.tileRows", 512)

# Similarity searches compare all pairs in groups up to this size, and prune larger groups.
CROWD_SIZE = IntSetting("spark.tagloom.crowdSize", 128)

# Average number of target vectors per cell in a vector search.
CELL_VECTORS = IntSetting("spark.tagloom.cellVectors", 256)

# Number of query vectors, and of target vectors, that one vector search task holds in memory.
TILE_VECTORS = IntSetting("spark.tagloom.tileVectors", 32_768)

# Queries sampled to measure recall. The square root of the query count is used if it is larger.
RECALL_QUERIES = IntSetting("spark.tagloom.recallQueries", 1000)

# Number of ratings that one task holds in memory while fitting a factor model.
BLOCK_RATINGS = IntSetting("spark.tagloom.blockRatings", 1_000_000)

# Bytes per core that a search shuffles at once. Larger searches run in multiple passes.
WAVE_BYTES = IntSetting("spark.tagloom.waveBytes", 512 * 2**20)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE must not, or cannot, resize.

    Uses the session's configured value. If unset, a local session gets one partition per core.
    """
    if configured := spark.conf.get(SHUFFLE_PARTITIONS, None):
        return int(configured)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return sc.defaultParallelism
    return max(sc.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def repartition_without_coalescing(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by key with a fixed partition count, for compute-heavy stages on small inputs."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
