"""Matrices too large for one task, kept as tables of tiles.

A row holds the tile in row ``i`` and column ``j`` of the matrix that its keys name, so one plan works on any number
of matrices. Tiles are shuffled to where they meet, and no task has more than a few of them in memory. Sums are taken
in a fixed order, so that a retried task gives the very same result.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from heliosweep.functions.sql import named
from heliosweep.models.gaussian_process import JITTERS, invert_lower_triangular
from heliosweep.operators.joins import LookupTable, union_all
from heliosweep.operators.kernels import (
    Columns,
    Kernel,
    apply_grouped_kernel,
    table_to_columns,
    column_to_matrix,
    build_output_schema,
    get_scalar,
    to_arrow_table,
)
from heliosweep.runtime import (
    delete_materialised,
    materialise,
    parallelism,
    ship_package,
)

TILE_SCHEMA = "height int, is_flipped boolean, cells binary"

_TILE_COLUMNS = ("height", "is_flipped", "cells")
_TILES_PER_BATCH = 4
# While a matrix is factored, its right-hand side stands before it as this column of tiles.
_RHS_INDEX = -1


def serialise_tile(tile: np.ndarray) -> Columns:
    return {"height": len(tile), "is_flipped": False, "cells": [tile.tobytes()]}


def deserialise_tiles(rows: pa.Table, name: str) -> dict:
    """The tiles of some rows by the column ``name``, in its order."""
    tiles = {}
    for label, height, is_flipped, cells in zip(
        *rows.select([name, *_TILE_COLUMNS]).columns
    ):
        tile = np.frombuffer(cells.as_buffer()).reshape(height.as_py(), -1)
        tiles[label.as_py()] = tile.T if is_flipped.as_py() else tile
    return dict(sorted(tiles.items()))


def cogroup_tiles(
    frames: Sequence[DataFrame],
    keys: Sequence[str],
    kernel: Kernel,
    added: str = TILE_SCHEMA,
) -> DataFrame:
    """Join one or two tables on ``keys`` and make a tile of what meets. Tiles cost alike, so one wave of tasks does."""
    return apply_grouped_kernel(
        frames,
        keys,
        kernel,
        build_output_schema(frames[0], keys, added),
        parallelism(frames[0]),
    )


@dataclass(frozen=True)
class TileAxis:
    """The tiles along one side: ``counts`` has ``n_tiles`` for each matrix. By default, that of a vector's width."""

    counts: LookupTable | None = None
    most: int = 1

    def counted(self, frame: DataFrame, row_id: str) -> DataFrame:
        return (
            frame.selectExpr("*", "1 AS n_tiles")
            if self.most == 1
            else self.counts.attach(frame, row_id=row_id)
        )

    def copies(self, frame: DataFrame, row_id: str, name: str) -> DataFrame:
        """Each row once for every tile along this side, numbered in ``name``."""
        return self.counted(frame, row_id).selectExpr(
            *frame.columns, f"explode(sequence(0, n_tiles - 1)) AS {name}"
        )


@dataclass(frozen=True)
class TiledMatrix:
    """``frame`` has the ``keys``, ``i``, ``j`` and the ``CELLS``. Absent tiles are zero."""

    frame: DataFrame
    keys: list[str]
    rows: TileAxis
    columns: TileAxis

    @classmethod
    def of_vectors(cls, parts: DataFrame, keys: list[str], rows: TileAxis) -> Self:
        """Matrices of one column, from the array ``values`` of each part ``i``."""
        frame = _map_rows(
            parts,
            [*keys, "i"],
            lambda part: serialise_tile(column_to_matrix(part, "values").T) | {"j": 0},
            f"j int, {TILE_SCHEMA}",
        )
        return cls(frame, keys, rows, TileAxis())

    def to_vectors(self, name: str) -> DataFrame:
        """Matrices of one row or column as the array ``name`` of each ``block``."""

        def flatten(row: pa.Table) -> Columns:
            return {
                name: [
                    tile.ravel() for tile in deserialise_tiles(row, "block").values()
                ]
            }

        blocks = self.frame.selectExpr("*", "i + j AS block")
        return _map_rows(
            blocks, [*self.keys, "block"], flatten, f"{name} array<double>"
        )

    def materialised(self) -> Self:
        return replace(self, frame=materialise(self.frame))

    def transposed(self) -> Self:
        turned = named(
            i="j", j="i", height="height", is_flipped="NOT is_flipped", cells="cells"
        )
        return TiledMatrix(
            self.frame.select(*self.keys, *turned), self.keys, self.columns, self.rows
        )

    def times(self, other: Self, needed: str = "true") -> Self:
        """The products. Tile (i, k) is sent to meet the other's (k, j) only where the condition ``needed`` holds."""

        def multiply(own: pa.Table, others: pa.Table) -> Columns | None:
            left = deserialise_tiles(own, "k")
            right = deserialise_tiles(others, "k")
            shared = [k for k in left if k in right]
            return (
                serialise_tile(sum(left[k] @ right[k] for k in shared))
                if shared
                else None
            )

        left = other.columns.copies(self.frame.withColumnRenamed("j", "k"), "i, k", "j")
        right = self.rows.copies(other.frame.withColumnRenamed("i", "k"), "k, j", "i")
        sides = [
            side.where(needed).selectExpr("*", f"k DIV {_TILES_PER_BATCH} AS part")
            for side in (left, right)
        ]
        products = cogroup_tiles(sides, [*self.keys, "i", "j", "part"], multiply)
        n_parts = math.ceil(self.columns.most / _TILES_PER_BATCH)
        return TiledMatrix(
            _sum_partial_tiles(products, self.keys, n_parts),
            self.keys,
            self.rows,
            other.columns,
        )

    def squared_norms(self) -> Self:
        """The sum of the squares in each column, as one row."""

        def square(row: pa.Table) -> Columns:
            [(part, tile)] = deserialise_tiles(row, "i").items()
            return serialise_tile(np.einsum("ij,ij->j", tile, tile)[None]) | {
                "i": 0,
                "part": part,
            }

        squares = _map_rows(
            self.frame, [*self.keys, "j"], square, f"i int, part bigint, {TILE_SCHEMA}"
        )
        return TiledMatrix(
            _sum_partial_tiles(squares, self.keys, self.rows.most),
            self.keys,
            TileAxis(),
            self.columns,
        )


@dataclass(frozen=True)
class CholeskyFactors:
    """With LLᵀ = A: the ``whitener`` L⁻¹, the ``whitened`` right-hand side L⁻¹y, and a row of ``figures`` per matrix.

    Those are its ``size``, the ``log_det`` of A, and the ``misfit`` yᵀA⁻¹y.
    """

    whitener: TiledMatrix | None
    whitened: TiledMatrix
    figures: DataFrame

    def whiten(self, tiles: TiledMatrix) -> TiledMatrix:
        """L⁻¹ times some matrices."""
        return self.whitener.times(tiles, "k <= i")

    def finish_solving(self, whitened: TiledMatrix) -> TiledMatrix:
        """A⁻¹b from L⁻¹b."""
        return self.whitener.transposed().times(whitened, "k >= i")


def cholesky_factorise(
    lower: TiledMatrix, side: TiledMatrix, noise: float, invert: bool = True
) -> CholeskyFactors:
    """Cholesky factors of symmetric matrices, given by their tiles with i >= j, plus ``noise`` on the diagonal.

    A matrix that is numerically singular is tried again with a little more noise, while the others keep theirs.
    Without ``invert`` there is no whitener, which halves the work.
    """
    keys, done = lower.keys, []
    tiles = lower.frame.unionByName(
        side.frame.withColumn("j", *named(j=str(_RHS_INDEX)))
    )
    sums = {name: f"sum({name})" for name in ("size", "log_det", "misfit")}
    for jitter in JITTERS:
        panels = _eliminate_columns(replace(lower, frame=tiles), noise + jitter, invert)
        failed = panels.where("isnan(log_det)").select(*keys).distinct()
        if failed.isEmpty():
            panels = union_all([*done, panels])
            whitener = (
                replace(lower, frame=panels.where("j BETWEEN 0 AND i"))
                if invert
                else None
            )
            whitened = replace(
                side,
                frame=panels.where(f"j = {_RHS_INDEX}").withColumn("j", *named(j="0")),
            )
            return CholeskyFactors(
                whitener, whitened, panels.groupBy(*keys).agg(*named(sums))
            )
        singular = LookupTable.of(failed, keys)
        done.append(singular.attach(panels, "left_anti", "i, j"))
        tiles = singular.attach(tiles, "left_semi", "i, j")
    raise np.linalg.LinAlgError(
        f"{singular.n_rows} matrices stay singular with {noise + jitter} on their diagonal"
    )


def _eliminate_columns(start: TiledMatrix, noise: float, invert: bool) -> DataFrame:
    """Eliminate a column of tiles per step, in all matrices at once, and return the *panels* of all steps.

    With D the inverse factor of the pivot, panel k is D times row k. Right of the pivot, that is column k of L,
    transposed. Up to the pivot it is row k of L⁻¹, because eliminated tiles make room for an identity that undergoes
    the same steps. So every later tile (i, j) loses the product of the panel's tiles i and j, wherever it lies.
    """
    keys, panels = start.keys, []
    rest = materialise(start.frame)
    for k in range(start.rows.most):
        first = 0 if invert else k
        in_row = named(
            j=f"if(i = {k}, j, i)",
            height="height",
            is_flipped=f"is_flipped != (i > {k})",
            cells="cells",
        )
        row = rest.where(f"(i = {k}) != (j = {k})").select(*keys, *in_row)
        pivots = start.rows.counted(rest.where(f"i = {k} AND j = {k}"), "i").select(
            *keys,
            *_TILE_COLUMNS,
            *named(
                j=f"explode(array_append(sequence({first}, n_tiles - 1), {_RHS_INDEX}))"
            ),
        )
        figures = f"i int, {TILE_SCHEMA}, size bigint, log_det double, misfit double"
        panels.append(
            materialise(
                cogroup_tiles(
                    [pivots, row],
                    [*keys, "j"],
                    partial(_compute_panel_tile, k, noise),
                    figures,
                )
            )
        )

        eliminated = rest
        if k + 1 < start.rows.most:
            panel = start.rows.counted(panels[-1], "j").where(f"n_tiles > {k + 1}")
            along = named(
                i="j",
                j=f"explode(array_append(sequence({first}, j), {_RHS_INDEX}))",
                is_right="false",
            )
            down = named(
                i=f"explode(sequence(greatest(j, {k + 1}), n_tiles - 1))",
                j="j",
                is_right="true",
            )
            factors = (
                panel.where(f"j > {k}")
                .select(*keys, *_TILE_COLUMNS, *along)
                .union(panel.select(*keys, *_TILE_COLUMNS, *down))
            )
            factors = factors if invert else factors.where(f"j != {k}")
            rest = materialise(
                cogroup_tiles(
                    [factors, rest.where(f"i > {k} AND j != {k}")],
                    [*keys, "i", "j"],
                    _update_trailing_tile,
                )
            )
        delete_materialised(eliminated)
    return union_all(panels)


def _compute_panel_tile(
    k: int, noise: float, pivots: pa.Table, row: pa.Table
) -> Columns:
    """Each tile factors the pivot for itself, which costs less than a stage would. NaN marks a singular pivot."""
    [(j, pivot)] = deserialise_tiles(pivots, "j").items()
    try:
        inverse = invert_lower_triangular(
            np.linalg.cholesky(pivot + noise * np.eye(len(pivot)))
        )
    except np.linalg.LinAlgError:
        inverse = np.full(pivot.shape, np.nan)
    if j == k:
        log_det = -2 * np.log(inverse.diagonal()).sum()
        return serialise_tile(inverse) | {
            "i": k,
            "size": len(pivot),
            "log_det": log_det,
            "misfit": 0.0,
        }
    tile = inverse @ deserialise_tiles(row, "j")[get_scalar(row, "j")]
    return serialise_tile(tile) | {
        "i": k,
        "size": 0,
        "log_det": 0.0,
        "misfit": (tile * tile).sum() if j == _RHS_INDEX else 0.0,
    }


def _update_trailing_tile(factors: pa.Table, own: pa.Table) -> Columns:
    left, right = deserialise_tiles(factors, "is_right").values()
    return serialise_tile(sum(deserialise_tiles(own, "j").values()) - left.T @ right)


def _sum_partial_tiles(parts: DataFrame, keys: list[str], n_parts: int) -> DataFrame:
    while n_parts > 1:
        regrouped = parts.select(
            *keys,
            "i",
            "j",
            *_TILE_COLUMNS,
            *named(k="part", part=f"part DIV {_TILES_PER_BATCH}"),
        )
        parts = cogroup_tiles(
            [regrouped],
            [*keys, "i", "j", "part"],
            lambda rows: serialise_tile(sum(deserialise_tiles(rows, "k").values())),
        )
        n_parts = math.ceil(n_parts / _TILES_PER_BATCH)
    return parts.drop("part")


def _map_rows(
    frame: DataFrame,
    kept: Sequence[str],
    convert: Callable[[pa.Table], Columns],
    added: str,
) -> DataFrame:
    """Turn every row into another, where it lies."""
    ship_package(frame.sparkSession)
    schema = build_output_schema(frame, kept, added)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (pa.table(batch.slice(place, 1)) for place in range(len(batch))):
                yield from to_arrow_table(
                    table_to_columns(row) | convert(row), arrow_schema
                ).to_batches()

    return frame.mapInArrow(run, schema)
