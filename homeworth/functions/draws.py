"""Deterministic pseudo-random numbers generated by hashing a row's key.

Values are reproducible across runs, partitionings and task retries. Values generated under
different namespaces are independent of each other.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, pmod

from homeworth.functions import sql

SEED = 42


def uniform(namespace: str, *keys: str, seed: int = SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return expr(
        f"shiftrightunsigned({_seeded_hash_sql(namespace, keys, seed)}, 11) / {sql.double(2**53)}"
    )


def seeded_randint(
    bound: Column, namespace: str, *keys: str, seed: int = SEED
) -> Column:
    """Return a pseudo-random integer in ``[0, bound)``."""
    return pmod(expr(_seeded_hash_sql(namespace, keys, seed)), bound)


def seeded_uniform_array(*keys: np.ndarray | int) -> np.ndarray:
    """Hash arrays of integer keys to doubles in [0, 1) with SplitMix64, for use inside a task."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        state = (
            state + np.asarray(key).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        )
        state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return (state >> 11) / 2.0**53


def _seeded_hash_sql(namespace: str, keys: tuple[str, ...], seed: int) -> str:
    return f"xxhash64({sql.text(f'{seed}:{namespace}')}, {', '.join(map(sql.quoted, keys))})"
