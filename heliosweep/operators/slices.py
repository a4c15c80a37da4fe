"""Split large groups into slices of bounded size and aggregate the per-slice results."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from heliosweep.functions.draws import uniform
from heliosweep.functions.numbers import ceil_div
from heliosweep.functions.sql import named
from heliosweep.operators.joins import LookupTable, replicate_rows
from heliosweep.operators.kernels import (
    Columns,
    Kernel,
    apply_grouped_kernel,
    column_to_matrix,
)
from heliosweep.runtime import SLICE_ROWS, materialise, parallelism

_SLICES_PER_TASK = 8
_SUM_FAN_IN = 16


def _sum_arrays(parts: pa.Table) -> np.ndarray:
    return column_to_matrix(parts, "sums").sum(axis=0)


@dataclass(frozen=True)
class GroupSlices:
    """A plan for splitting a table's groups into slices. Most groups fit in one; ``oversize`` lists the others."""

    keys: list[str]
    oversize: LookupTable | None
    most_slices: int
    n_tasks: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], slice_size: int | None = None
    ) -> Self:
        return cls.from_sizes(
            materialise(df.groupBy(*keys).agg(*named(n_rows="count(*)"))),
            keys,
            slice_size,
        )

    @classmethod
    def from_sizes(
        cls, group_sizes: DataFrame, keys: Sequence[str], slice_size: int | None = None
    ) -> Self:
        """Build the plan from a materialised table with each group's ``n_rows``."""
        slice_size = slice_size or SLICE_ROWS.of(group_sizes)
        counts = group_sizes.select(
            *keys, "n_rows", *named(n_slices=ceil_div("n_rows", slice_size))
        )
        totals = counts.selectExpr(
            "sum(n_rows)", "sum(n_slices)", "max(n_slices)"
        ).first()
        n_rows, n_slices, max_slices = (total or 1 for total in totals)
        oversize = (
            LookupTable.of(counts.filter("n_slices > 1").drop("n_rows"), keys)
            if max_slices > 1
            else None
        )
        target_tasks = max(
            2 * parallelism(group_sizes), n_rows // (slice_size * _SLICES_PER_TASK)
        )
        return cls(list(keys), oversize, max_slices, min(n_slices, target_tasks))

    def counted(self, df: DataFrame, row_id: str = "run_id") -> DataFrame:
        """Add ``n_slices``, the number of slices in each row's group."""
        if self.oversize is None:
            return df.selectExpr("*", "1L AS n_slices")
        return self.oversize.attach(df, "left", row_id).fillna(1, ["n_slices"])

    def small(self, df: DataFrame) -> DataFrame:
        """Return the rows of groups that fit in one slice."""
        return df if self.oversize is None else self.oversize.attach(df, "left_anti")

    def large(self, df: DataFrame, row_id: str = "run_id") -> DataFrame:
        return (
            df.limit(0)
            if self.oversize is None
            else self.oversize.attach(df, "left_semi", row_id)
        )

    def assign(
        self, df: DataFrame, fraction_expr: str, row_id: str = "run_id"
    ) -> DataFrame:
        """Add ``slice`` by bucketing ``fraction_expr``, which must be uniform between 0 and 1, in ascending order."""
        return self.counted(df, row_id).select(
            "*", *named(slice=f"floor({fraction_expr} * n_slices)")
        )

    def apply(
        self,
        df: DataFrame,
        side_df: DataFrame,
        kernel: Kernel,
        schema: StructType,
        row_id: str = "run_id",
    ) -> DataFrame:
        """Call ``kernel`` on every slice of ``df`` together with all ``side_df`` rows of its group.

        ``side_df`` holds data of bounded size per group, such as a model. It is shuffled to the slices that
        need it rather than broadcast, because the number of groups grows with the data.
        """
        if self.oversize is None:
            frames = [
                frame.selectExpr("*", "0L AS slice", "1L AS n_slices")
                for frame in (df, side_df)
            ]
            return apply_grouped_kernel(frames, self.keys, kernel, schema, self.n_tasks)
        sliced_df = self.assign(df, uniform("slice", row_id), row_id)
        replicated_df = replicate_rows(
            self.counted(side_df, self.keys[0]), "n_slices", "slice", self.keys
        )
        return apply_grouped_kernel(
            [sliced_df, replicated_df],
            [*self.keys, "slice"],
            kernel,
            schema,
            self.n_tasks,
        )

    def hand_back(
        self, df: DataFrame, parts: DataFrame, kernel: Kernel, schema: StructType
    ) -> DataFrame:
        """Call ``kernel`` on the same slices as ``apply``, cogrouped with ``parts`` on the keys and ``slice``."""
        sliced_df = self.assign(df, uniform("slice", "run_id"))
        return apply_grouped_kernel(
            [sliced_df, parts], [*self.keys, "slice"], kernel, schema, self.n_tasks
        )

    def add_up(
        self, partials: DataFrame, reducer: Callable[[pa.Table], Any] = _sum_arrays
    ) -> DataFrame:
        """Tree-reduce ``sums`` over each group's slices with ``reducer``, in a deterministic order."""

        def merge_partials(parts: pa.Table) -> Columns:
            return {"sums": [reducer(parts.sort_by("part"))]}

        keys = [*self.keys, "slice"]
        schema = partials.select(*keys, "sums").schema
        remaining_slices = self.most_slices
        while remaining_slices > 1:
            regroup_cols = named(part="slice", slice=f"slice DIV {_SUM_FAN_IN}")
            partials = apply_grouped_kernel(
                [partials.select(*self.keys, "sums", *regroup_cols)],
                keys,
                merge_partials,
                schema,
                self.n_tasks,
            )
            remaining_slices = math.ceil(remaining_slices / _SUM_FAN_IN)
        return partials.select(*self.keys, "sums")
