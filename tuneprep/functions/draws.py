"""Deterministic pseudo-random numbers hashed from row values, independent of partitioning.

Results are reproducible across clusters and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2**32


def hash_content(seed: int, *cols: str) -> Column:
    """Hash the seed and the columns' string values to an integer in ``[0, HASH_RANGE)``.

    Each column is hashed separately, so moving text between columns changes the result. Null is
    treated as an empty string. MD5 is used so that other tools can reproduce the value.
    """
    digests = [
        F.md5(F.coalesce(F.col(name).cast("string"), F.lit(""))) for name in cols
    ]
    digest = F.md5(F.concat(F.lit(f"{seed}:"), *digests))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def derive_row_seed(seed: int, salt: str, *key_cols: str) -> Column:
    """Derive a 64-bit seed for each key. Different salts produce independent seeds."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def hash_key(seed: int, salt: str, key_col: str) -> Column:
    """Hash each key to an integer in ``[0, HASH_RANGE)``."""
    return F.pmod(derive_row_seed(seed, salt, key_col), F.lit(HASH_RANGE))
