"""Deterministic random values hashed from row keys, reproducible across retries, reruns and partitionings.

``purpose`` salts the hash: the same row and seed give independent values for different purposes.
"""

import numpy as np

from heliosweep.functions.sql import text

SEED = 42

# The increment and the multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
_SPLITMIX_CONSTANTS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def random_key(purpose: str, *keys: str, seed: int = SEED) -> str:
    """Hash the keys to a uniform bigint. The hash is injective for a single bigint key, so ids never collide."""
    return f"xxhash64({seed}L, {text(purpose)}, {', '.join(keys)})"


def key_to_uniform(key: str) -> str:
    """Map a random key to the open interval (0, 1), preserving key order."""
    return f"((shiftright({key}, 24) + 0.5D) / {2**40}D + 0.5D)"


def uniform(purpose: str, *keys: str, seed: int = SEED) -> str:
    return key_to_uniform(random_key(purpose, *keys, seed=seed))


def random_bits(keys: np.ndarray, stream: int, seed: int = SEED) -> np.ndarray:
    """Return 64 uniform random bits per key, independent across streams. Uses NumPy, for use inside a task."""
    increment, multiplier1, multiplier2 = _SPLITMIX_CONSTANTS
    state = (
        keys.astype(np.uint64) * increment
        + (seed * multiplier1 + (int(stream) + 1) * multiplier2) % 2**64
    )
    state = (state ^ state >> 30) * multiplier1
    state = (state ^ state >> 27) * multiplier2
    return state ^ state >> 31


def uniform_array(keys: np.ndarray, stream: int, seed: int = SEED) -> np.ndarray:
    """Return a uniform float in [0, 1) per key, derived from ``random_bits``."""
    return (random_bits(keys, stream, seed) >> 11).view(np.int64) * 2.0**-53
