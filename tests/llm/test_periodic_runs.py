import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliosweep.llm.periodic_runs import collapse_runs, z_function
from tests.llm.support import EDGE_CASE_TEXTS, documents, sorted_rows, random_text


def brute_force(
    text: str | None, min_length: int = 12
) -> tuple[str, list[tuple[int, int, int]]]:
    """Return the collapsed text and each run's (start, period, length) by comparing the text with all its shifts."""
    words = (text or "").encode().split()
    word_ids = np.unique(np.array(words, dtype=object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // 2 + 1):
        is_equal = np.concatenate(
            [[False], word_ids[:-period] == word_ids[period:], [False]]
        )
        spans = np.flatnonzero(np.diff(is_equal)).reshape(-1, 2) + [0, period]
        for start, end in spans[
            np.diff(spans)[:, 0] >= max(min_length, 2 * period)
        ].tolist():
            run = word_ids[start:end]
            if not any(
                np.array_equal(run[:-shift], run[shift:]) for shift in range(1, period)
            ):
                runs.append((start, period, end - start))
    dropped = {
        pos
        for start, period, length in runs
        for pos in range(start + period, start + length)
    }
    return b" ".join(
        word for pos, word in enumerate(words) if pos not in dropped
    ).decode(), sorted(runs)


def make_periodic_texts() -> list[str]:
    """Generate small-vocabulary texts with nested repeats, plus the Fibonacci word, which has runs at every scale."""
    rng = random.Random(0)
    texts = []
    fibonacci = ["a", "a b"]
    for _ in range(120):
        words = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(0, 25))
        for _ in range(rng.randint(0, 4)):
            start = rng.randint(0, len(words))
            unit = words[start : start + rng.randint(1, 40)]
            words[start:start] = (unit * 5)[: rng.randint(0, 4 * len(unit))]
        texts.append(" ".join(words))
    while len(fibonacci[-1]) < 1_500:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    periods = (5, 6, 7, 8, 31, 32, 33, 255, 256)
    tandem_repeats = [
        f"{random_text(n, n % 9)} {random_text(-n - 0.5, n)}\t{random_text(-n - 0.5, n)}"
        for n in periods
    ]
    return [
        *texts,
        fibonacci[-1],
        *tandem_repeats,
        *(text.rpartition(" ")[0] for text in tandem_repeats),
        "a " * 11,
        "a " * 12,
    ]


def assert_matches_brute_force(spark, rows: list[tuple], min_length: int = 12) -> None:
    actual = collapse_runs(documents(spark, rows), min_length).collect()
    expected = [(doc_id, *brute_force(text, min_length)) for doc_id, text in rows]
    assert sorted_rows(
        (row.doc_id, row.text, list(map(tuple, row.runs))) for row in actual
    ) == sorted_rows(expected)
    assert all(
        row.n_words - row.n_dropped == len(row.text.encode().split()) for row in actual
    )


@given(st.lists(st.integers(0, 1), max_size=40))
@settings(deadline=None)
def test_z_function_returns_common_prefix_lengths(items):
    def common_prefix_length(pos: int) -> int:
        return max(
            n for n in range(len(items) - pos + 1) if items[:n] == items[pos : pos + n]
        )

    assert z_function(items) == list(map(common_prefix_length, range(len(items))))


@pytest.mark.parametrize("min_length", [2, 12, 25])
def test_merges_runs_across_tile_boundaries(spark, as_if_huge, min_length):
    assert_matches_brute_force(
        spark, list(enumerate(make_periodic_texts())), min_length
    )


def test_handles_long_texts_and_edge_case_rows(spark):
    repeated_passage = random_text(1, 2_600)
    texts = [
        f"{random_text(2, 700)} {repeated_passage} {repeated_passage}\r\n{repeated_passage[:3_000]} end",
        "ha " * 9_000,
        "é  \x0bü " * 8,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(enumerate(texts + make_periodic_texts()))
    rows += [(None, "x y " * 7), (None, "x y " * 7), (None, "z " * 13), (0, "w " * 20)]
    assert_matches_brute_force(spark, rows)
    assert collapse_runs(documents(spark, [])).collect() == []
