"""Pack tokenised documents into training sequences with little padding and few document splits."""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliosweep.llm.cutting_stock import solve_integer_patterns
from heliosweep.llm.scratch import ScratchDir, MaterializedTable, write_table
from heliosweep.llm.texts import map_rows
from heliosweep.llm.tokenising import ID_BYTES
from heliosweep.runtime import SLICE_ROWS, materialise, new_scratch_path

# The linear program has one row per length bucket. Piece lengths are rounded up in steps of capacity / _GRAINS,
# except for pieces shorter than _LEAST_ROUNDED steps, where rounding could add more than 1.2%.
_GRAINS, _LEAST_ROUNDED = 512, 64
_PLAN_SCHEMA = """
    size long, patterned long, stream_start long,
    runs array<struct<first_rank long, stop_rank long, first_sequence long, per_sequence long>>"""


def pack_documents(
    tokens: DataFrame, capacity: int = 2048, max_padding: float = 0.02
) -> DataFrame:
    """Pack the ``(doc_id, ids)`` rows from `tokenising.tokenise` into sequences of at most ``capacity`` token ids.

    Documents are split into pieces at multiples of the capacity. A linear program over the histogram of piece lengths
    selects packing patterns, and the pieces of each length fill the pattern slots in rank order. Pieces left over from
    rounding, or that only fit patterns with a padding fraction above ``max_padding``, are concatenated into an overflow
    stream that is split at sequence boundaries.

    Returns a row per piece: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``.
    Each token belongs to exactly one piece, and offsets are contiguous. Every input row is packed, including duplicates
    and rows with a null ``doc_id``; a row with null or empty ``ids`` yields no pieces. Pieces of equal length are
    ranked by a hash of their document. The tokens remain in the shared checkpoint directory, which the result reads.
    """
    spark = tokens.sparkSession
    count_expr = f"length(ids) div {ID_BYTES} AS doc_tokens"
    counted = tokens.selectExpr("doc_id", "ids", count_expr, "xxhash64(ids) AS digest")
    token_table = write_table(
        counted.withColumn("row", F.monotonically_increasing_id()),
        new_scratch_path(spark, "tokens"),
    )
    step = -(-capacity // _GRAINS)
    bin_size = capacity // step * step
    size_expr = f"if(length < {_LEAST_ROUNDED * step}, length, (length + {step - 1}) div {step} * {step})"
    pieces = (
        token_table.frame.filter("doc_tokens > 0")
        .selectExpr(
            "row",
            "doc_id",
            "digest",
            "doc_tokens",
            f"explode(sequence(0L, doc_tokens - 1, {bin_size})) AS start",
        )
        .withColumn("length", F.expr(f"least(doc_tokens - start, {bin_size})"))
        .withColumn("size", F.expr(size_expr))
    )
    with ScratchDir(spark, "packing") as scratch:
        histogram = dict(sorted(pieces.groupBy("size").count().collect()))
        plan = spark.createDataFrame(
            _build_packing_plan(histogram, bin_size, max_padding), _PLAN_SCHEMA
        )
        assigned = scratch.save(
            _assign_to_sequences(
                _rank_pieces(pieces, token_table, scratch).join(
                    F.broadcast(plan), "size"
                ),
                bin_size,
            )
        )
        assignment = F.struct("start", "length", "sequence_id", "offset")
        by_row = assigned.frame.groupBy("row").agg(
            F.collect_list(assignment).alias("pieces")
        )
        joined = token_table.frame.join(assigned.lookup(materialise(by_row)), "row")
    ids_expr = (
        f"substring(ids, int(start * {ID_BYTES} + 1), int(length * {ID_BYTES})) AS ids"
    )
    return joined.selectExpr(
        "doc_id", "ids", "doc_tokens", "inline(pieces)"
    ).selectExpr(
        "doc_id", "start", "length", ids_expr, "doc_tokens", "sequence_id", "offset"
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Combine the output of `pack_documents` into one ``(sequence_id, input_ids, piece_lengths)`` row per sequence.

    Each sequence is padded to ``capacity``, unless its length is a power of two.
    """

    def concat_and_pad(parts: list[bytes]) -> tuple:
        ids = np.frombuffer(b"".join(parts), "<i4")
        padding = 0 if len(ids).bit_count() == 1 else capacity - len(ids)
        return np.pad(ids, (0, padding), constant_values=pad_id), [
            len(part) // ID_BYTES for part in parts
        ]

    grouped = pieces.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, ids))).ids AS parts")
    )
    schema = "input_ids array<int>, piece_lengths array<int>"
    return map_rows(grouped, ["sequence_id"], [F.col("parts")], concat_and_pad, schema)


def _build_packing_plan(
    histogram: dict[int, int], bin_size: int, max_padding: float
) -> list[tuple]:
    """Return, for each size, the rank ranges assigned to each pattern and the overflow stream offset of the rest."""
    sizes = np.array(list(histogram), np.int64)
    demand = np.array(list(histogram.values()), np.int64)
    rank_ranges = defaultdict(list)
    n_assigned = defaultdict(int)
    n_sequences = 0
    for pattern, n_uses in solve_integer_patterns(sizes, demand, bin_size):
        if pattern @ sizes >= (1 - max_padding) * bin_size:
            for size, slots in zip(
                sizes[pattern > 0].tolist(), pattern[pattern > 0].tolist()
            ):
                rank_ranges[size].append(
                    (
                        n_assigned[size],
                        n_assigned[size] + slots * n_uses,
                        n_sequences,
                        slots,
                    )
                )
                n_assigned[size] += slots * n_uses
            n_sequences += n_uses
    plan, stream_offset = [], n_sequences * bin_size
    for size, count in histogram.items():
        plan.append((size, n_assigned[size], stream_offset, rank_ranges[size]))
        stream_offset += (count - n_assigned[size]) * size
    return plan


def _rank_pieces(
    pieces: DataFrame, token_table: MaterializedTable, scratch: ScratchDir
) -> DataFrame:
    """Rank the pieces of each size from 0: the row number within a hash slice plus the counts of preceding slices."""
    n_slices = token_table.rows // SLICE_ROWS.of(pieces) + 1
    sliced = pieces.withColumn(
        "slice", F.expr(f"pmod(xxhash64(doc_id, digest, start), {n_slices})")
    )
    offset_expr = "sum(count) OVER (PARTITION BY size ORDER BY slice) - count AS before"
    slice_offsets = scratch.save(
        sliced.groupBy("size", "slice").count().selectExpr("size", "slice", offset_expr)
    )
    local_rank = F.expr(
        "row_number() OVER (PARTITION BY size, slice ORDER BY doc_id, digest, start, row) - 1"
    )
    ranked = sliced.withColumn("place", local_rank).join(
        slice_offsets.lookup(), ["size", "slice"]
    )
    return ranked.selectExpr("row", "start", "length", "size", "before + place AS rank")


def _assign_to_sequences(planned: DataFrame, bin_size: int) -> DataFrame:
    """Assign each piece a sequence and offset, splitting overflow pieces that cross a sequence boundary in two."""
    pattern_position = f"(run.first_sequence + (rank - run.first_rank) div run.per_sequence) * {bin_size}"
    split_expr = f"""inline(array(
        struct(start, head AS length, position div {bin_size} AS sequence_id),
        struct(start + head AS start, length - head AS length, position div {bin_size} + 1 AS sequence_id)))"""
    window = "PARTITION BY sequence_id ORDER BY size, rank"
    return (
        planned.withColumn(
            "run", F.expr("get(filter(runs, run -> rank < run.stop_rank), 0)")
        )
        .withColumn(
            "position",
            F.expr(
                f"coalesce({pattern_position}, stream_start + (rank - patterned) * size)"
            ),
        )
        .withColumn(
            "head", F.expr(f"least(length, {bin_size} - position % {bin_size})")
        )
        .selectExpr("row", "size", "rank", split_expr)
        .filter("length > 0")
        .selectExpr(
            "row",
            "start",
            "length",
            "sequence_id",
            f"sum(length) OVER ({window}) - length AS offset",
        )
    )
