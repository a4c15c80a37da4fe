import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliosweep.llm import fingerprints
from heliosweep.llm.fingerprints import (
    NUM_BUCKETS,
    MAX_DIGEST_DISTANCE,
    digest_distance,
    digest,
    fingerprint_texts,
    digest_similarity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    sorted_rows,
    random_text,
)


def parts(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(bytes.fromhex(fingerprint), np.uint8)
    return data[:3].astype(int), [2, 1] @ np.unpackbits(data[3:]).reshape(
        2, NUM_BUCKETS
    )


def reference_difference(a: str, b: str) -> int:
    header_diffs, code_diffs = (np.abs(x - y) for x, y in zip(parts(a), parts(b)))
    return min(
        8 * header_diffs.sum() + np.where(code_diffs == 3, 6, code_diffs).sum(),
        MAX_DIGEST_DISTANCE,
    )


def reference_digest(data: bytes) -> str:
    """Compute the digest byte by byte, using plain Python integers."""
    counts = [0] * NUM_BUCKETS
    padded = bytes(4) + data
    for end, last in enumerate(data):
        for salt, (first, second) in enumerate(
            itertools.combinations(padded[end : end + 4], 2)
        ):
            mixed = int.from_bytes([salt, first, second, last]) * 0x9E3779B1 % 2**32
            counts[(mixed ^ mixed >> 15) * 0x85EBCA6B % 2**32 * NUM_BUCKETS >> 32] += 1
    lower, median, upper = quartiles = [
        sorted(counts)[NUM_BUCKETS * q // 4 - 1] for q in (1, 2, 3)
    ]
    codes = [sum(count > quartile for quartile in quartiles) for count in counts]
    bits = "".join(str(code >> shift & 1) for shift in (1, 0) for code in codes)
    header = (
        round(math.log(len(data) + 1, 1.1)),
        16 * lower // max(upper, 1),
        16 * median // max(upper, 1),
    )
    return bytes(header).hex() + int(bits, 2).to_bytes(NUM_BUCKETS // 4).hex()


@pytest.mark.parametrize("words", [0, 1, 30, 900])
def test_digest_matches_reference_implementation(words):
    data = random_text(0, words, "abcdeé日").encode()
    assert digest(data) == reference_digest(data)


def test_buckets_are_quartile_encoded_over_full_text(monkeypatch):
    data = random_text(0, 40_000).encode()
    counts, (_, codes) = fingerprints.triplet_counts(data), parts(digest(data))
    assert (
        counts.sum() == 6 * len(data) and (np.diff(codes[counts.argsort()]) >= 0).all()
    )
    assert np.abs(np.bincount(codes) - NUM_BUCKETS / 4).max() <= 3
    monkeypatch.setattr(fingerprints, "_BYTES_AT_ONCE", 999)
    assert (fingerprints.triplet_counts(data) == counts).all()


def test_similarity_decreases_with_edit_count(spark):
    text = random_text(1, 400)
    variants = [mutate_text(text, 0, num_edits) for num_edits in (0, 4, 40, 200)] + [
        random_text(2, 400),
        None,
    ]
    pairs = spark.createDataFrame(
        [(i, text, variant) for i, variant in enumerate(variants)],
        "doc_id long, text string, other string",
    )
    a, b = F.col("a"), F.col("b")
    rows = sorted(
        fingerprint_texts(pairs, {"a": "text", "b": "other"})
        .select("*", digest_distance(a, b), digest_similarity(a, b))
        .collect()
    )
    assert [row[3] for row in rows] == [
        reference_difference(row.a, row.b) for row in rows
    ]
    scores = [row[4] for row in rows]
    assert scores == sorted(scores, reverse=True)
    assert scores[0] == 1 and scores[1] > 0.85 and 0 <= scores[-1] <= scores[4] < 0.3


def test_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (4, "x")]
    actual = fingerprint_texts(documents(spark, rows)).withColumn(
        "none", digest_similarity(F.col("fingerprint"), F.lit(None))
    )
    assert sorted_rows(actual.collect()) == sorted_rows(
        (doc_id, digest((text or "").encode()), None) for doc_id, text in rows
    )
    assert fingerprint_texts(documents(spark, [])).collect() == []
