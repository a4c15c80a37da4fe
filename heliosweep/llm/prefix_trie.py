"""Build a prefix trie over conversation turns to find shared prefixes and the savings from deduplicating them.

Conversations are deduplicated and sorted. The members of a node then form a contiguous range, which extends as long as
the longest common prefix (LCP) of consecutive conversations is at least the node's depth. Both ends of each prefix's
range are found by binary search in a sparse table of those LCPs, independently of other prefixes and without a stack.

The sparse table has two levels. Each task builds the table for one block of the sorted order. A table of bounded size
over the block minima maps a prefix that spans blocks to the block where its node starts, and Spark aggregates the
partial nodes.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from heliosweep.functions.sql import named
from heliosweep.llm.sparse_table import SparseTable
from heliosweep.llm.texts import slice_batches
from heliosweep.operators.kernels import (
    Columns,
    apply_grouped_kernel,
    get_scalar,
    vector,
)
from heliosweep.operators.ranking import with_position
from heliosweep.runtime import SLICE_ROWS, materialise, ship_package

_MAX_BLOCKS = 1 << 17
_ROLE = "coalesce(role, '')"
_TEXT = "coalesce(text, '')"
# Turns are keyed by 128 bits of a cryptographic hash to avoid shuffling or sorting their text.
_TURN_KEY = f"substring(unhex(sha2(concat(length({_ROLE}), ':', {_ROLE}, {_TEXT}), 256)), 1, 16)"
_END_KEY = "unhex(sha2(to_json(path), 256))"
# Aggregate function for each column when merging a node's partial rows from several blocks.
_NODE_AGGREGATES = {
    "conv_id": "min",
    "n_convs": "sum",
    "n_children": "sum",
    "n_leaves": "sum",
    "saved_chars": "sum",
    "last_rank": "max",
}
_NODE_COLUMNS = (
    *_NODE_AGGREGATES,
    "depth",
    "first_rank",
    "parent_rank",
    "parent_conv_id",
    "n_ends",
    "turn_key",
    "end_key",
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversation prefixes, stored as DataFrames.

    ``nodes`` has one row per distinct prefix of ``depth`` turns, plus one for the root if there is any conversation.
    A node's members are the ``n_convs`` conversations with that prefix; ``conv_id`` is their smallest id, and
    ``n_ends`` of them end at the node. They span ``first_rank`` to ``last_rank`` in the sorted distinct conversations.
    ``n_leaves`` and ``saved_chars`` (the code points in all but one copy of each turn) cover the node's subtree.
    ``endings`` has one row per conversation, with the ``end_key`` of the node where it ends.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn, which are null for the root."""
        keyed = turns.select(
            "conv_id", *named(turn_key=_TURN_KEY, role=_ROLE, text=_TEXT)
        )
        return self.nodes.join(
            keyed.dropDuplicates(["conv_id", "turn_key"]),
            ["conv_id", "turn_key"],
            "left",
        )

    def with_end_checksums(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-separated ids that end at each node.

        Id ranges are collected in parallel. Only the hashing is sequential, and it holds one range in memory at a time.
        """
        ship_package(self.nodes.sparkSession)
        range_key = named(stretch=f"conv_id DIV {SLICE_ROWS.of(self.nodes)}")
        ids_agg = named(
            ids="array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',')"
        )
        id_ranges = self.endings.groupBy("end_key", *range_key).agg(*ids_agg)
        sorted_ranges = (
            id_ranges.repartition("end_key")
            .sortWithinPartitions("end_key", "stretch")
            .drop("stretch")
        )
        checksums = sorted_ranges.mapInArrow(
            _hash_ranges, "end_key binary, ends_sha256 string"
        )
        non_terminal = self.nodes.filter("n_ends = 0").select(
            "*", *named(ends_sha256="sha2('', 256)")
        )
        return non_terminal.unionByName(self.nodes.join(checksums, "end_key"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build the trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``, which may be of any length.

    Turns are ordered by ``turn``, nulls first, with ties broken by content hash; a duplicate row counts as a repeated
    turn. A null role or text is treated as empty. Rows with a null ``conv_id`` are ignored. A ``conv_id`` in
    ``conversations`` that has no turns is an empty conversation that ends at the root.
    """
    paths = materialise(_build_paths(turns, conversations))
    distinct = paths.groupBy("path", "sizes").agg(
        *named(conv_id="min(conv_id)", copies="count(*)")
    )
    ranked = materialise(_with_lcp(materialise(with_position(distinct, [], ["path"]))))
    return PrefixTrie(
        _merge_partial_nodes(materialise(_build_partial_nodes(ranked))),
        paths.select("conv_id", *named(end_key=_END_KEY)),
    )


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation, with its turn keys as ``path`` and their code point counts as ``sizes``."""
    steps = turns.select(
        "conv_id",
        *named(step=f"struct(turn, {_TURN_KEY} AS key, length({_TEXT}) AS size)"),
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    grouped = (
        steps.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(*named(steps="sort_array(collect_list(step))"))
    )
    return grouped.select(
        *named(conv_id="bigint(conv_id)", path="steps.key", sizes="steps.size")
    )


def _with_lcp(ranked: DataFrame) -> DataFrame:
    """Add ``lcp``, the prefix length shared with the previous row. It is -1 for the first row, where the root starts."""
    previous = ranked.select(*named(position="position + 1", previous="path"))
    first_mismatch = "array_position(zip_with(path, previous, (own, other) -> own <=> other), false) - 1"
    lcp = named(lcp=f"int(coalesce({first_mismatch}, -1))")
    return ranked.join(previous, "position", "left").select(*ranked.columns, *lcp)


def _build_partial_nodes(ranked: DataFrame) -> DataFrame:
    """Compute the partial nodes of each block. The block size grows if there would be too many blocks to broadcast."""
    spark = ranked.sparkSession
    n_rows = ranked.count()
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        n_rows // (8 * SLICE_ROWS.of(ranked)),
    )
    block_size = max(
        min(SLICE_ROWS.of(ranked), n_rows // n_tasks + 1),
        math.ceil(n_rows / _MAX_BLOCKS),
    )
    blocks = ranked.select(
        "*", *named(block=f"position DIV {block_size}", end_key=_END_KEY)
    )
    summary = blocks.groupBy("block").agg(
        *named(least="min(lcp)", first="min_by(lcp, position)")
    )
    summary = summary.toArrow().sort_by("block")
    block_index = spark.sparkContext.broadcast(
        (SparseTable(vector(summary, "least")), np.append(vector(summary, "first"), -1))
    )
    dtypes = {
        name: "binary" if name.endswith("_key") else "long"
        for name in (*_NODE_COLUMNS, "home")
    }
    columns = [f"{name} {dtype}" for name, dtype in dtypes.items()] + [
        "is_first boolean",
        "is_whole boolean",
    ]
    schema = StructType.fromDDL(", ".join(columns))
    return apply_grouped_kernel(
        [blocks],
        ["block"],
        lambda rows: _partial_nodes_for_block(rows, *block_index.value),
        schema,
        n_tasks,
    )


def _partial_nodes_for_block(
    rows: pa.Table, block_minima: SparseTable, first_lcps: np.ndarray
) -> Columns:
    """Find the member range of every prefix in a block, and emit each node from its first member in the block."""
    rows, block = rows.sort_by("position"), get_scalar(rows, "block")
    lcp = np.append(vector(rows, "lcp"), first_lcps[block + 1])
    copies = vector(rows, "copies")
    paths = rows["path"].combine_chunks()
    sizes = rows["sizes"].combine_chunks()
    n_turns = paths.value_lengths().to_numpy().astype(np.int64)

    # Each conversation's prefixes are laid out contiguously, from the empty prefix at ``roots`` to the full path.
    roots = np.cumsum(n_turns + 1) - n_turns - 1
    row = np.repeat(np.arange(len(roots)), n_turns + 1)
    depth = np.arange(len(row)) - roots[row]
    lcp_table = SparseTable(np.append(-1, lcp[1:-1]))
    start = lcp_table.extend_left(row + 1, depth) - 1
    stop = lcp_table.extend_right(row + 1, depth)
    min_conv_id = SparseTable(vector(rows, "conv_id")).minimum(start, stop)

    def sum_over_members(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[stop] - prefix_sums[start]

    last_size = np.insert(
        sizes.flatten().to_numpy().astype(np.int64), roots - np.arange(len(roots)), 0
    )
    chars = last_size.cumsum()
    chars -= chars[roots][row]
    # Every member except a node's first saves the prefix it shares with the previous member, minus the ancestor turns.
    is_first = depth > lcp[row]
    n_convs = sum_over_members(copies)
    shared = chars[roots + np.maximum(lcp[:-1], 0)]
    saved = (
        sum_over_members(shared + (copies - 1) * chars[roots + n_turns])
        - is_first * shared[row]
    )
    saved -= (n_convs - is_first) * (chars - last_size)
    children = np.flatnonzero(is_first & (depth > 0))
    n_children = np.bincount(
        roots[start[children - 1]] + depth[children] - 1, minlength=len(row)
    )

    is_end = depth == n_turns[row]
    offset = get_scalar(rows, "position")
    columns = {
        "conv_id": min_conv_id,
        "n_convs": n_convs,
        "n_children": n_children,
        "n_leaves": sum_over_members(lcp[1:] < n_turns),
        "saved_chars": saved,
        "depth": depth,
        "first_rank": offset + start,
        "last_rank": offset + stop - 1,
        "parent_rank": np.ma.array(offset + np.roll(start, 1), mask=depth == 0),
        "parent_conv_id": np.ma.array(np.roll(min_conv_id, 1), mask=depth == 0),
        "n_ends": is_end * copies[row],
        "turn_key": paths.flatten().take(
            pa.array(np.arange(len(row)) - row - 1, mask=depth == 0)
        ),
        "end_key": rows["end_key"].take(pa.array(row, mask=~is_end)),
        "home": np.where(
            is_first,
            block,
            block_minima.extend_left(np.full(len(row), block), depth) - 1,
        ),
        "is_first": is_first,
        "is_whole": is_first & (lcp[stop] < depth),
    }
    return dict(zip(columns, pa.table(columns).filter(start == row).columns))


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge partial nodes into one row per node.

    Of the nodes that start in a given ``home`` block, at most one per depth extends beyond it. A node has at most one
    partial row per block, and each partial row has at most one block of children, so there are no hot keys.
    """
    agg_exprs = {
        name: f"{func}({name}) OVER (PARTITION BY home, depth)"
        for name, func in _NODE_AGGREGATES.items()
    }
    spanning = materialise(
        partial_nodes.filter("NOT is_whole").withColumns(
            dict(zip(agg_exprs, named(agg_exprs)))
        )
    )
    parents = spanning.select(
        *named(parent_rank="first_rank", depth="depth + 1", across_blocks="conv_id")
    )
    nodes = (
        partial_nodes.filter("is_whole")
        .union(spanning.filter("is_first"))
        .join(parents, ["parent_rank", "depth"], "left")
    )
    corrected = nodes.withColumn(
        "parent_conv_id", *named(parent="coalesce(across_blocks, parent_conv_id)")
    )
    return corrected.select(*_NODE_COLUMNS).drop("parent_rank")


def _hash_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_checksum(id_ranges: Iterator[tuple[bytes, str]]) -> str:
        digest = hashlib.sha256(next(id_ranges)[1].encode())
        for _, ids in id_ranges:
            digest.update(f",{ids}".encode())
        return digest.hexdigest()

    rows = (
        row
        for batch in slice_batches(batches)
        for row in zip(*batch.to_pydict().values())
    )
    checksums = (
        (key, compute_checksum(id_ranges))
        for key, id_ranges in itertools.groupby(rows, itemgetter(0))
    )
    for chunk in itertools.batched(checksums, SLICE_ROWS.default):
        yield pa.RecordBatch.from_arrays(
            list(map(pa.array, zip(*chunk))), ["end_key", "ends_sha256"]
        )
