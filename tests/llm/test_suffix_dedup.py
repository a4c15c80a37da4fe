import hashlib
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from heliosweep.llm import queries, suffix_dedup
from heliosweep.llm.suffix_array import build_suffix_array
from heliosweep.llm.suffix_dedup import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    sorted_rows,
    random_text,
    read,
)


def brute_force(
    texts: list[str | None], window: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Return the deduplicated bytes and the removed spans for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[offset : offset + window]
        for data in encoded
        for offset in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if counts[data[offset : offset + window]] > 1:
                mask[offset : offset + window] = b"x" * window
        results.append(
            (
                bytes(b for b, masked in zip(data, mask) if not masked),
                [m.span() for m in re.finditer(b"x+", mask)],
            )
        )
    return results


@given(st.lists(st.sampled_from([0, 1, 2**22]), max_size=60))
@settings(deadline=None, max_examples=300)
def test_suffix_array_is_sorted(symbols):
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


def test_sample_documents_match_brute_force(sample):
    rows, expected = read(sample, "documents"), []
    for row, (deduped, spans) in zip(
        rows, brute_force([row["text"] for row in rows], 200)
    ):
        size = len(row["text"].encode())
        expected.append(
            (
                row["doc_id"],
                size,
                size - len(deduped),
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
            )
        )
    actual = queries.repeated_passages(sample.spark, sample.folder).drop("spans")
    assert sorted_rows(actual.collect()) == sorted_rows(expected)


def test_skewed_anchors_periodic_texts_and_edge_cases_match_brute_force(
    spark, as_if_huge
):
    phrase = random_text(1, 20)[:27]
    passage = random_text(2, 40)
    long_text = random_text(3, 14_000)
    texts = [
        random_text(i, 8, "ab") + phrase + random_text(-i - 0.5, 8, "ab")
        for i in range(150)
    ]
    texts += [
        passage,
        mutate_text(passage, 0, 2),
        "q" * 30,
        "r" * 31,
        "st" * 100,
        long_text + long_text[32_750:32_800],
    ]
    texts += [
        random_text(4, 20)[:29],
        random_text(4, 20)[29:],
        random_text(4, 20)[:58],
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (None, random_text(5, 20)),
        (None, random_text(5, 20)),
        (0, random_text(6, 20) + passage),
    ]
    actual = remove_repeats(documents(spark, rows), window=30, as_bytes=True).collect()
    expected = [
        (doc_id, *result)
        for (doc_id, _), result in zip(
            rows, brute_force([text for _, text in rows], 30)
        )
    ]
    assert sorted_rows(
        (row.doc_id, bytes(row.text), list(map(tuple, row.spans))) for row in actual
    ) == sorted_rows(expected)


def test_drops_multibyte_characters_split_by_span(spark):
    passage = random_text(0, 60)
    actual = remove_repeats(
        documents(spark, [(1, f"1{passage}é!"), (2, f"2{passage}è?")])
    ).collect()
    assert sorted((row.text, row.n_removed) for row in actual) == [
        ("1!", len(passage) + 1),
        ("2?", len(passage) + 1),
    ]


def test_high_frequency_passage_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_PIECES_PER_SALT", 3)
    passage = random_text(0, 80)
    texts = [
        f"{random_text(n, 20)} {passage * (n % 3 == 0)} {random_text(-n - 0.5, 40)}"
        for n in range(1, 300)
    ] + [passage] * 2
    actual = (
        remove_repeats(documents(spark, list(enumerate(texts))), as_bytes=True)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (bytes(row.text), list(map(tuple, row.spans))) for row in actual
    ] == brute_force(texts, 200)
    assert remove_repeats(documents(spark, [])).collect() == []
