"""Deterministic pseudo-random values derived from row content, independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def portable_hash(seed: int, *values: Column | str) -> Column:
    """Hash ``seed:value:value`` to an integer below 2**32, reproducible in any tool with MD5."""
    digest = F.md5(F.concat_ws(":", F.lit(seed), *values))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def percent_bucket(seed: int, *id_cols: str) -> Column:
    """Assign a bucket from 0 to 99 using the ``portable_hash`` of the id columns."""
    return (portable_hash(seed, *id_cols) % 100).cast("int")


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the columns to a number in [0, 1), uniformly distributed over distinct values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def count_salt_buckets(row_count_col: str, rows_per_bucket: int) -> Column:
    """Return how many salt buckets a group needs for about ``rows_per_bucket`` rows in each."""
    return F.ceil(F.col(row_count_col) / rows_per_bucket).cast("int")


def explode_salts(n_buckets: Column) -> Column:
    """Generate one row per salt value from 0 to ``n_buckets - 1``."""
    return F.explode(F.sequence(F.lit(0), n_buckets - 1))


def hash_salt(n_buckets: Column, *columns: str) -> Column:
    """Hash the columns to a salt value from 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*columns), n_buckets).cast("int")


def set_fingerprint(*columns: str, only: Column | None = None) -> Column:
    """Aggregate a group of distinct rows into a 128-bit fingerprint without collecting them."""
    hashes = [F.xxhash64(F.lit(half), *columns) for half in ("high", "low")]
    halves = [
        F.bit_xor(row_hash if only is None else F.when(only, row_hash))
        for row_hash in hashes
    ]
    return F.concat_ws("-", *map(F.hex, halves))
