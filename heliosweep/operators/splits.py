"""Reproducible test splits and cross-validation folds. All of them order runs by a hash of ``run_id``."""

import bisect
import itertools
import math
from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import DataFrame

from heliosweep.functions.draws import SEED, random_key, uniform
from heliosweep.functions.sql import double, named
from heliosweep.operators.ranking import with_random_position
from heliosweep.operators.slices import GroupSlices

TEST_FRACTION = 0.2
N_FOLDS = 5

_KEY_BITS = 64
_BITS_PER_PASS = 12


class RandomOrder:
    """A random ordering of a table that can be split at exact ranks without sorting or shuffling rows.

    The hash value at a given rank is located using histograms of the hash's leading bits. Each pass over the ids
    narrows the range by a factor of 4096, so a trillion rows take four passes. Only histograms are collected.
    """

    def __init__(self, runs: DataFrame, purpose: str, seed: int = SEED):
        self._key = random_key(purpose, "run_id", seed=seed)
        self._keys = runs.select(*named(key=self._key))
        self._buckets = self._histogram(str(_KEY_BITS - _BITS_PER_PASS))
        self.n_rows = sum(count for _, _, count in self._buckets)

    def before(self, ranks: Iterable[int]) -> list[str]:
        """For each rank n, return a SQL predicate that matches exactly the first n rows."""
        ranks = list(ranks)
        while True:
            offsets = list(
                itertools.accumulate(
                    (count for _, _, count in self._buckets), initial=0
                )
            )
            bucket_indices = [bisect.bisect_right(offsets, rank) - 1 for rank in ranks]
            to_refine = {
                index
                for index, rank in zip(bucket_indices, ranks)
                if offsets[index] < rank
            }
            if not to_refine:
                return [
                    (
                        f"{self._key} < {self._buckets[i][0]}L"
                        if i < len(self._buckets)
                        else "true"
                    )
                    for i in bucket_indices
                ]
            self._refine(to_refine)

    def fold_starts(self, n_folds: int) -> list[int]:
        """Return each fold's starting rank, followed by the total row count. Remainder rows go to the first folds."""
        size, remainder = divmod(self.n_rows, n_folds)
        return [fold * size + min(fold, remainder) for fold in range(n_folds + 1)]

    def fold(self, n_folds: int) -> str:
        """Return a SQL expression that assigns each row to a fold."""
        predicates = self.before(self.fold_starts(n_folds)[1:])
        return f"CASE {' '.join(f'WHEN {predicate} THEN {fold}' for fold, predicate in enumerate(predicates))} END"

    def _refine(self, bucket_indices: set[int]) -> None:
        cases = []
        for index in bucket_indices:
            lower_bound, bits, count = self._buckets[index]
            refined_bits = (
                max(bits - _BITS_PER_PASS, 0) if count > 2**_BITS_PER_PASS else 0
            )
            if refined_bits == bits:
                raise ValueError(
                    "Rows cannot be dealt exactly, because run_id is not unique"
                )
            cases.append(
                f"WHEN shiftright(key, {bits}) = {lower_bound >> bits}L THEN {refined_bits}"
            )
        unchanged_buckets = [
            bucket
            for index, bucket in enumerate(self._buckets)
            if index not in bucket_indices
        ]
        self._buckets = sorted(
            unchanged_buckets + self._histogram(f"CASE {' '.join(cases)} END")
        )

    def _histogram(self, bits_expr: str) -> list[tuple[int, int, int]]:
        """Return (lower bound, width in bits, row count) per bucket, skipping keys where ``bits_expr`` is null."""
        keys = self._keys.select("key", *named(bits=bits_expr)).filter(
            "bits IS NOT NULL"
        )
        buckets = keys.groupBy(
            *named(lowest="shiftleft(shiftright(key, bits), bits)"), "bits"
        ).count()
        return sorted(map(tuple, buckets.collect()))


def with_split(
    runs: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: 'test' for exactly ``test_share`` of all runs (rounded up), 'train' for the rest."""
    order = RandomOrder(runs, "split", seed)
    [is_test] = order.before([math.ceil(order.n_rows * _to_exact_fraction(test_share))])
    return runs.select("*", *named(split=_split_label_expr(is_test)))


def with_study_split(
    runs: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Like ``with_split``, but stratified by study. Each study's split is independent of other studies' rows."""
    fraction = _to_exact_fraction(test_share)
    ranked_df = with_random_position(
        runs, GroupSlices.of(runs, ["study_id"]), "study split", seed
    )
    # For any n, this selects exactly ceil(n * fraction) of the first n positions.
    is_test = f"pmod(-position * {fraction.numerator}, {fraction.denominator}) < {fraction.numerator}"
    return ranked_df.select("*", *named(split=_split_label_expr(is_test))).drop(
        "position"
    )


def with_folds(runs: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Add a ``fold`` column that randomly assigns runs to folds whose sizes differ by at most one."""
    return runs.select("*", *named(fold=RandomOrder(runs, "fold", seed).fold(n_folds)))


def with_stable_split(
    runs: DataFrame,
    test_share: float = TEST_FRACTION,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` and, for training rows, ``fold`` from ``run_id`` alone, so new runs never reassign existing ones."""
    is_test = f"{uniform('stable split', 'run_id', seed=seed)} < {double(test_share)}"
    fold = f"int({uniform('stable fold', 'run_id', seed=seed)} * {n_folds})"
    return runs.select(
        "*",
        *named(split=_split_label_expr(is_test), fold=f"if({is_test}, NULL, {fold})"),
    )


def _to_exact_fraction(test_share: float) -> Fraction:
    """Convert ``test_share`` to an exact fraction, so floating-point error cannot inflate a rounded-up row count."""
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    return Fraction(test_share).limit_denominator(100_000)


def _split_label_expr(is_test: str) -> str:
    return f"if({is_test}, 'test', 'train')"
