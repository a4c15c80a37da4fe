"""Near-duplicate detection for embeddings, using exact cosine similarity search with early pruning.

Unit vectors are rotated onto their principal axes, so that the leading dimensions carry the most information. After
any prefix of dimensions, the rest of a dot product is at most the product of the two suffix norms; a pair is pruned as
soon as its upper bound falls below the threshold. Tile pairs are skipped if their bounding boxes are too far apart.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliosweep.llm.components import SpanningForest, assign_component_ids, union_find
from heliosweep.llm.scratch import ScratchDir
from heliosweep.runtime import ConfigLimit, materialise, ship_package

# Number of distinct vectors per tile. Each task holds two tiles in memory.
TILE_VECTORS = ConfigLimit("spark.heliosweep.llm.tileVectors", 8192)

_BLOCK_SIZE = 512
_BOUNDING_BOX_DIMS = 4
_NUM_STAGES = 4
# Dense matrix products are faster than per-pair lookups until less than this fraction of a block's pairs remains.
_SPARSE_FRACTION = 0.005
# Bounds are computed in single precision; this margin absorbs the rounding error.
_PRUNING_TOLERANCE = 1e-3
_NEIGHBOURS_SCHEMA = "a long, b long, neighbours long"


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    column: str = "embedding",
) -> DataFrame:
    """Find connected components, linking vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row with its id, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the smallest id in its component) and ``kept`` (whether that is its own id). Vectors that are null, empty or zero,
    or contain a null or non-finite value, are never linked, and neither are two vectors of different lengths.
    Duplicate rows are linked to each other. A null id is never used as a component id and is not kept.
    """
    ship_package(vectors.sparkSession)
    is_valid = "exists(raw, x -> x != 0) AND forall(raw, x -> abs(x) < double('inf'))"
    rows = vectors.select(F.col(id_column).alias("id"), F.col(column).alias("raw"))
    rows = rows.selectExpr("id", f"IF({is_valid}, raw, NULL) AS vector")
    deduped = (
        rows.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.count("*"), F.min("id"))
    )
    with ScratchDir(vectors.sparkSession, "embedding-dedup") as scratch:
        indexed = deduped.toDF("vector", "copies", "first_id").withColumn(
            "node", F.monotonically_increasing_id()
        )
        nodes = scratch.save(indexed.withColumn("width", F.size("vector"))).frame
        edge_dfs = [
            _find_neighbours(
                nodes.filter(F.col("width") == dim), num_nodes, dim, threshold, scratch
            )
            for dim, num_nodes in nodes.groupBy("width")
            .count()
            .filter("count > 1")
            .collect()
        ]
        empty_edges = nodes.selectExpr(
            "node AS a", "node AS b", "0L AS neighbours"
        ).limit(0)
        edges = scratch.save(reduce(DataFrame.union, edge_dfs, empty_edges)).frame
        degrees = edges.groupBy(F.col("a").alias("node")).agg(
            F.sum("neighbours").alias("neighbours")
        )
        components = assign_component_ids(
            nodes, union_find(edges, scratch), scratch
        ).join(degrees, "node", "left")
        result = rows.join(components, "vector", "left").selectExpr(
            "id",
            "coalesce(copies - 1, 0) + coalesce(neighbours, 0)",
            "coalesce(component_id, id)",
            "coalesce(id = coalesce(component_id, id), false)",
        )
        return materialise(result.toDF(id_column, "n_links", "component_id", "kept"))


def _find_neighbours(
    nodes: DataFrame, num_nodes: int, dim: int, threshold: float, scratch: ScratchDir
) -> DataFrame:
    """Return, per tile pair and linked node ``a``, its neighbour count there and a node ``b`` in its component."""
    search = _SimilaritySearch(_principal_axes(nodes, dim), threshold)
    num_tiles = -(-num_nodes // TILE_VECTORS.of(nodes))
    schema = f"node long, copies long, vector {dict(nodes.dtypes)['vector']}, leading array<double>"
    projected = scratch.save(
        nodes.select("node", "copies", "vector").mapInArrow(search.add_leading, schema)
    ).frame
    tiled = _partition_by_first_axis(projected, num_tiles)
    tile_pairs = scratch.save(
        _find_candidate_tile_pairs(
            tiled, num_tiles, min(dim, _BOUNDING_BOX_DIMS), threshold
        )
    )
    replicated = tiled.join(tile_pairs.lookup(), "tile").selectExpr(
        "least(tile, other) AS low",
        "greatest(tile, other) AS high",
        "tile",
        "node",
        "copies",
        "vector",
    )
    return replicated.groupBy("low", "high").applyInArrow(
        lambda pair: search.compare_tiles(pair), _NEIGHBOURS_SCHEMA
    )


def _principal_axes(nodes: DataFrame, dim: int) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' second-moment matrix, largest eigenvalue first.

    The vectors are not centred, because that would change their cosine similarities.
    """

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _normalise_rows(_matrix(batch["vector"]))
            moments += unit_vectors.T @ unit_vectors
        flat_indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch(
            {"cell": flat_indices, "value": moments.ravel()[flat_indices]}
        )

    sums = (
        nodes.select("vector")
        .mapInArrow(sum_moments, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    lower_triangle = np.bincount(
        sums[0].to_numpy(), sums[1].to_numpy(), dim * dim
    ).reshape(dim, dim)
    return np.linalg.eigh(lower_triangle).eigenvectors[:, ::-1].copy()


def _partition_by_first_axis(projected: DataFrame, n: int) -> DataFrame:
    """Assign vectors to at most ``n`` tiles by quantile. A tiny jitter breaks ties; bounding boxes use true values."""
    keyed = projected.withColumn("key", F.expr("leading[0] + hash(node) * 1e-16"))
    quantiles = (
        keyed.approxQuantile("key", [i / n for i in range(1, n)], 0.05 / n)
        if n > 1
        else []
    )
    bucketizer = Bucketizer(
        splits=[-np.inf, *sorted(set(quantiles)), 2.0, np.inf],
        inputCol="key",
        outputCol="tile",
    )
    return bucketizer.transform(keyed).withColumn("tile", F.col("tile").cast("int"))


def _find_candidate_tile_pairs(
    tiled: DataFrame, num_tiles: int, axes: int, threshold: float
) -> DataFrame:
    """Return ``(tile, other)`` pairs, in both orders, whose bounding boxes are close enough to contain a match."""
    ranges = ", ".join(
        f"struct(min(leading[{axis}]) AS lo, max(leading[{axis}]) AS hi)"
        for axis in range(axes)
    )
    boxes = tiled.groupBy("tile").agg(F.expr(f"array({ranges}) AS box"))
    gaps = "zip_with(box, other_box, (x, y) -> greatest(x.lo - y.hi, y.lo - x.hi, 0))"
    return (
        boxes.withColumn("other", F.expr(f"explode(sequence(0, {num_tiles - 1}))"))
        .join(boxes.toDF("other", "other_box"), "other")
        .filter(
            f"aggregate({gaps}, 0D, (total, gap) -> total + gap * gap) <= {2 - 2 * threshold + _PRUNING_TOLERANCE}"
        )
        .select("tile", "other")
    )


def _matrix(column: pa.Array) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two so that its squares cannot overflow."""
    matrix = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class _SimilaritySearch:
    axes: np.ndarray
    threshold: float

    def add_leading(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading = (
                _normalise_rows(_matrix(batch["vector"]))
                @ self.axes[:, :_BOUNDING_BOX_DIMS]
            )
            yield batch.append_column("leading", pa.array(list(leading)))

    def compare_tiles(self, tile_pair: pa.Table) -> pa.Table:
        tile_pair = tile_pair.sort_by("tile")
        tile_ids, nodes, copies = (
            tile_pair[name].to_numpy() for name in ("tile", "node", "copies")
        )
        vectors = _StagedVectors(
            _matrix(tile_pair["vector"].combine_chunks()), self.axes
        )
        size = len(tile_pair)
        first_tile_size = np.count_nonzero(tile_ids == tile_ids[0])
        forest = SpanningForest(size)
        neighbours = np.zeros(size, np.int64)
        for row_start in range(0, first_tile_size, _BLOCK_SIZE):
            rows = slice(row_start, min(row_start + _BLOCK_SIZE, first_tile_size))
            for column_start in range(
                row_start if first_tile_size == size else first_tile_size,
                size,
                _BLOCK_SIZE,
            ):
                left, right = vectors.linked(
                    rows,
                    slice(column_start, column_start + _BLOCK_SIZE),
                    self.threshold,
                )
                left, right = left[left < right], right[left < right]
                np.add.at(neighbours, left, copies[right])
                np.add.at(neighbours, right, copies[left])
                forest.add(left, right)
        return pa.table(
            {"a": nodes, "b": nodes[forest.roots()], "neighbours": neighbours}
        ).filter(neighbours > 0)


class _StagedVectors:
    """Vectors whose principal coordinates are split into pruning stages, with the suffix norm after each stage."""

    def __init__(self, matrix: np.ndarray, axes: np.ndarray):
        self._matrix = matrix
        self._norms = np.linalg.norm(matrix, axis=1)
        rotated = (_normalise_rows(matrix) @ axes).astype(np.float32)
        self._stages = [
            np.ascontiguousarray(stage)
            for stage in np.array_split(rotated, _NUM_STAGES, axis=1)
        ]
        ends = np.cumsum([stage.shape[1] for stage in self._stages])
        self._suffixes = [np.linalg.norm(rotated[:, end:], axis=1) for end in ends]
        # Append the suffix norm as an extra coordinate, so that one matrix product gives a block's upper bounds.
        self._bounding = [
            np.column_stack([rotated[:, :end], suffix])
            for end, suffix in zip(ends, self._suffixes)
        ]

    def linked(
        self, rows: slice, columns: slice, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs in a block that meet the threshold, verifying unpruned candidates on the original values."""
        left, right = (
            np.unique(side)
            for side in self._hopeful(rows, columns, threshold - _PRUNING_TOLERANCE)
        )
        cosines = (
            self._matrix[left]
            @ self._matrix[right].T
            / np.outer(self._norms[left], self._norms[right])
        )
        match_left, match_right = np.nonzero(cosines >= threshold)
        return left[match_left], right[match_right]

    def _hopeful(
        self, rows: slice, columns: slice, min_bound: float
    ) -> tuple[np.ndarray, np.ndarray]:
        for stage_index, augmented in enumerate(self._bounding):
            bounds = augmented[rows] @ augmented[columns].T
            is_candidate = bounds >= min_bound
            if np.count_nonzero(is_candidate) <= _SPARSE_FRACTION * is_candidate.size:
                break
        indices = np.flatnonzero(is_candidate)
        left = indices // is_candidate.shape[1] + rows.start
        right = indices % is_candidate.shape[1] + columns.start
        partial_dots = (
            bounds.ravel()[indices]
            - self._suffixes[stage_index][left] * self._suffixes[stage_index][right]
        )
        for stage, suffix in zip(
            self._stages[stage_index + 1 :], self._suffixes[stage_index + 1 :]
        ):
            partial_dots += np.einsum("ij,ij->i", stage[left], stage[right])
            is_candidate = partial_dots + suffix[left] * suffix[right] >= min_bound
            left = left[is_candidate]
            right = right[is_candidate]
            partial_dots = partial_dots[is_candidate]
        return left, right
