"""Locality-sensitive document digests from the quartiles of triplet counts, based on Oliver, Cheng and Chen (2013).

A digest is a hex string: one byte for the log length, two for the ratios of the lower quartile and the median to the
upper quartile, and a two-bit code per bucket for the quartile its count falls in. The high bits of all buckets come
first, then the low bits, so that Spark can compare 32 buckets with a few bitwise operations.
"""

import itertools
import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliosweep.llm.texts import map_rows, utf8

NUM_BUCKETS = 512
# A bucket pair costs the difference of its quartile codes, or 6 for opposite extremes: 1.625 on average if random.
MAX_DIGEST_DISTANCE = NUM_BUCKETS * 13 // 8

_WINDOW_BYTES = 5
_BYTES_AT_ONCE = 1 << 16
_LENGTH_STEP = 1.1
_HEADER_WEIGHT = NUM_BUCKETS // 64
# Odd multipliers that mix well: 2**32 divided by the golden ratio, and the first constant of MurmurHash3's finaliser.
_HASH_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)


def fingerprint_texts(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per input row with a digest of each text; ``columns`` maps output names to text columns.

    By default, ``fingerprint`` is computed from ``text``. Every text gets a digest regardless of its length, null is
    treated as empty, and identical texts have identical digests.
    """
    columns = columns or {"fingerprint": "text"}
    schema = ", ".join(f"`{name}` string" for name in columns)
    return map_rows(
        docs,
        keep,
        list(map(utf8, columns.values())),
        lambda *texts: tuple(map(digest, texts)),
        schema,
    )


def digest(data: bytes) -> str:
    counts = triplet_counts(data)
    quartiles = np.sort(counts)[NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    quartile_codes = np.searchsorted(quartiles, counts)
    lower, median, upper = quartiles.tolist()
    header = [
        round(math.log(len(data) + 1, _LENGTH_STEP)),
        16 * lower // max(upper, 1),
        16 * median // max(upper, 1),
    ]
    return (
        bytes(header) + np.packbits([quartile_codes >> 1, quartile_codes & 1]).tobytes()
    ).hex()


def triplet_counts(data: bytes) -> np.ndarray:
    """Hash each byte with every pair of its four preceding bytes (zero-padded) and return the count per bucket."""
    padded = np.frombuffer(bytes(_WINDOW_BYTES - 1) + data, np.uint8)
    counts = np.zeros(NUM_BUCKETS, np.int64)
    for start in range(0, len(data), _BYTES_AT_ONCE):
        chunk = padded[start : start + _BYTES_AT_ONCE + _WINDOW_BYTES - 1].astype(
            np.uint32
        )
        size = len(chunk) - _WINDOW_BYTES + 1
        high, middle = chunk << 16, chunk << 8
        for salt, (first, second) in enumerate(
            itertools.combinations(range(_WINDOW_BYTES - 1), 2)
        ):
            triplets = (
                high[first : first + size]
                | middle[second : second + size]
                | chunk[-size:]
            )
            hashes = (triplets | salt << 24) * _HASH_MULTIPLIERS[0]
            hashes = (hashes ^ hashes >> 15) * _HASH_MULTIPLIERS[1]
            counts += np.bincount(
                hashes // ((1 << 32) // NUM_BUCKETS), minlength=NUM_BUCKETS
            )
    return counts


def digest_distance(left: Column, right: Column) -> Column:
    """Return a distance from 0 (identical) to ``MAX_DIGEST_DISTANCE`` (unrelated), or null if either digest is null."""

    def read_uint(hex_digest: Column, offset: Column, num_bytes: int) -> Column:
        return F.conv(
            F.substring(hex_digest, 2 * offset + 1, 2 * num_bytes), 16, 10
        ).cast("long")

    def add_bucket_costs(distance: Column, offset: Column) -> Column:
        high_a, high_b = (read_uint(side, offset, 4) for side in (left, right))
        low_a, low_b = (
            read_uint(side, offset + NUM_BUCKETS // 8, 4) for side in (left, right)
        )
        return F.aggregate(
            F.array(
                F.array(
                    high_a.bitwiseXOR(high_b),
                    low_a.bitwiseXOR(low_b),
                    high_a.bitwiseXOR(low_a),
                )
            ),
            distance,
            lambda acc, masks: acc + _bucket_costs(masks[0], masks[1], masks[2]),
        )

    header_cost = sum(
        F.abs(read_uint(left, F.lit(i), 1) - read_uint(right, F.lit(i), 1))
        for i in range(3)
    )
    distance = F.aggregate(
        F.lit(list(range(3, 3 + NUM_BUCKETS // 8, 4))),
        _HEADER_WEIGHT * header_cost,
        add_bucket_costs,
    )
    return F.when(
        left.isNotNull() & right.isNotNull(),
        F.least(distance, F.lit(MAX_DIGEST_DISTANCE)),
    )


def digest_similarity(left: Column, right: Column) -> Column:
    """Rescale `digest_distance` to a similarity from 1 (identical) to 0 (unrelated)."""
    return 1 - digest_distance(left, right) / MAX_DIGEST_DISTANCE


def _bucket_costs(
    high_differs: Column, low_differs: Column, is_inner: Column
) -> Column:
    """Sum the bucket costs. If both bits differ, the codes are the two inner quartiles (cost 1) or the extremes (6)."""
    both_differ = high_differs.bitwiseAND(low_differs)
    base_cost = 2 * F.bit_count(high_differs) + F.bit_count(low_differs)
    return (
        base_cost
        + 3 * F.bit_count(both_differ)
        - 5 * F.bit_count(both_differ.bitwiseAND(is_inner))
    )
