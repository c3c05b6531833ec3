"""Seeded hashes as a deterministic replacement for random numbers.

Unlike ``rand()`` and ``uuid()``, a value derived only from a row's key is stable across runs,
repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default seeds: one for sampling, delays and assignments, another for replay selection.
SAMPLE_SEED = 42
REPLAY_SEED = 99


def seeded_hash(seed: int, key: Column | str) -> Column:
    """Compute an engine-independent 60-bit hash: the first 15 MD5 hex digits of ``seed:key``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def hash_bucket(seed: int, key: Column | str, num_buckets: Column | int) -> Column:
    """Hash ``key`` uniformly into ``[0, num_buckets)``; null if ``num_buckets`` is 0."""
    return F.try_mod(seeded_hash(seed, key), F.lit(num_buckets))
