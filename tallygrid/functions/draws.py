"""Hash-based pseudorandom values. They are deterministic per row, so task retries produce the same results."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a value in (0, 1], uniformly distributed over the distinct values of ``key_cols``."""
    return (shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) + 1) / float(2**53)


def hash_bucket(num_buckets: Column | str, *key_cols: Column | str) -> Column:
    """Return a bucket ID in [0, ``num_buckets``), uniformly distributed over the distinct values of ``key_cols``."""
    return pmod(xxhash64(*key_cols), num_buckets)
