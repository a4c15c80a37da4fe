"""Exact substring deduplication with a sharded suffix array.

Only suffixes that share their first ``window`` bytes need to be co-located. Suffixes are therefore partitioned by their
*anchor* (minimizer): the smallest hash among the short substrings of that window, which equal windows share.
Consecutive suffixes usually have the same anchor and are shuffled together as one *piece* of text. Each shard sorts the
suffixes of its distinct pieces with the DC3 algorithm and compares adjacent prefixes. Text with a unique anchor cannot
repeat and is never shuffled, and the pieces of a skewed anchor are repartitioned using longer anchors.
"""

from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliosweep.functions.sql import named
from heliosweep.llm.scratch import ScratchDir, MaterializedTable
from heliosweep.llm.suffix_array import find_repeated_windows
from heliosweep.llm.texts import (
    DOCUMENT_KEY_COLUMNS,
    join_to_documents,
    document_key,
    slice_batches,
    map_rows,
    merge_spans,
    utf8,
)
from heliosweep.operators.joins import salted_join
from heliosweep.operators.kernels import build_output_schema
from heliosweep.runtime import ConfigLimit, materialise, ship_package

# Target bytes of text per suffix array shard, and the maximum that a single anchor may contribute.
SHARD_BYTES = ConfigLimit("spark.heliosweep.llm.shardBytes", 1 << 20)

_WINDOWS_PER_BATCH = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15
_PIECES_PER_SALT = 500
_SOURCE_KEY = [*DOCUMENT_KEY_COLUMNS, "origin"]
_PIECE_SCHEMA = (
    "start int, length int, anchor long, digest long, hits long, copies long"
)


def remove_repeats(
    docs: DataFrame,
    window: int = 200,
    keep: Sequence[str] = ("doc_id",),
    as_bytes: bool = False,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs elsewhere, in the same document or another.

    All occurrences are removed, including overlapping ones, and matches never cross document boundaries. Returns one
    row per input row with the remaining ``text``, the original ``n_bytes``, ``n_removed`` and the maximal removed
    ``spans`` as byte offsets. Partially removed characters are dropped too, unless ``as_bytes`` is set, which returns
    exactly the remaining bytes. Texts may be of any length, and null is treated as empty. Duplicate rows count as
    repeated text; ids may be null or non-unique.
    """
    texts = docs.select(*document_key(), F.lit(0).alias("origin"), utf8().alias("data"))
    with ScratchDir(docs.sparkSession, "suffix-dedup") as scratch:
        spans = scratch.save(
            merge_spans(
                _find_repeated_spans(texts, window, max(window // 3, 1), scratch),
                DOCUMENT_KEY_COLUMNS,
            )
        )
        spans_by_doc = spans.frame.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            F.expr("sort_array(collect_list(struct(start, end))) spans")
        )
        joined, spans_col = join_to_documents(
            docs, spans.lookup(materialise(spans_by_doc)), "spans"
        )
    text_type = "binary" if as_bytes else "string"
    schema = f"text {text_type}, n_bytes long, n_removed long, spans array<struct<start int, end int>>"
    return map_rows(
        joined,
        keep,
        [utf8(), spans_col],
        partial(_remove_spans, as_bytes=as_bytes),
        schema,
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_bytes: int, scratch: ScratchDir
) -> DataFrame:
    """Return spans covering the repeated windows of ``texts``, whose ``data`` starts at document offset ``origin``."""
    ship_package(texts.sparkSession)
    split_fn = partial(_split_texts, window=window, anchor_bytes=anchor_bytes)
    schema = build_output_schema(texts, _SOURCE_KEY, _PIECE_SCHEMA)
    pieces_and_runs = scratch.save(
        texts.select(*_SOURCE_KEY, "data").mapInArrow(split_fn, schema)
    ).frame
    pieces = pieces_and_runs.filter("copies > 0")
    shared_anchors = (
        pieces.groupBy("anchor")
        .agg(*named(hits="sum(hits)", count="count(*)"))
        .filter("hits > 1")
    )
    candidates = scratch.save(
        _filter_by_keys(pieces, scratch.save(shared_anchors).frame, ["anchor"])
    ).frame

    # Identical pieces are repeats in their entirety, so the suffix array needs only one representative of them.
    aggregates = named(
        count="count(*)",
        copies="sum(copies)",
        example=f"min(struct({', '.join(_SOURCE_KEY)}, start, length))",
    )
    distinct_pieces = scratch.save(
        candidates.groupBy("anchor", "digest").agg(*aggregates)
    ).frame
    duplicates = _filter_by_keys(
        candidates.filter("copies = 1"),
        distinct_pieces.filter("count > 1"),
        ["anchor", "digest"],
    )
    unresolved_anchors = (
        distinct_pieces.groupBy("anchor")
        .agg(*named(count="count(*)", fewest="min(copies)"))
        .filter("fewest = 1")
    )
    to_fetch = scratch.save(
        _filter_by_keys(
            distinct_pieces.select("anchor", "example.*"),
            scratch.save(unresolved_anchors).frame,
            ["anchor"],
        )
    )
    fetched = scratch.save(_fetch_piece_bytes(texts, to_fetch), bytes=F.sum("length"))
    spans = (
        pieces_and_runs.filter("copies = 0")
        .unionByName(duplicates)
        .selectExpr(*DOCUMENT_KEY_COLUMNS, "start", "start + length AS end")
    )
    if not fetched.rows:
        return spans
    return spans.union(
        scratch.save(_sort_suffixes(fetched, window, anchor_bytes, scratch)).frame
    )


def _filter_by_keys(
    pieces: DataFrame, key_counts: DataFrame, keys: list[str]
) -> DataFrame:
    """Semi-join ``pieces`` with ``key_counts`` on ``keys``, using its ``count`` column to salt the skewed keys."""
    return salted_join(
        pieces,
        key_counts.select(*keys),
        keys,
        "left_semi",
        "doc_id, start",
        key_counts,
        _PIECES_PER_SALT,
    )


def _fetch_piece_bytes(texts: DataFrame, wanted: MaterializedTable) -> DataFrame:
    """Join the ``wanted`` pieces to their source texts and extract their bytes."""
    source_key = F.struct(*DOCUMENT_KEY_COLUMNS, "origin").alias("source")
    pieces_by_source = wanted.frame.groupBy(source_key).agg(
        F.expr("collect_list(struct(anchor, start, length)) AS pieces")
    )
    return (
        texts.select(source_key, "data")
        .join(wanted.lookup(pieces_by_source), "source")
        .selectExpr("source.*", "data", "inline(pieces)")
        .selectExpr(
            *DOCUMENT_KEY_COLUMNS,
            "start AS origin",
            "substring(data, start - origin + 1, length) data",
            "anchor",
            "length",
        )
    )


def _sort_suffixes(
    fetched: MaterializedTable, window: int, anchor_bytes: int, scratch: ScratchDir
) -> DataFrame:
    """Find the repeated spans in distinct pieces. A window-length anchor has only one piece, so it is never skewed."""
    pieces = fetched.frame
    max_bytes = SHARD_BYTES.of(fetched.frame)
    anchor_sizes = pieces.groupBy("anchor").agg(F.sum("length").alias("bytes"))
    skewed_anchors = scratch.save(
        anchor_sizes.filter(
            f"bytes > {max_bytes} AND {anchor_bytes} < {window}"
        ).select("anchor")
    )
    schema = pieces.selectExpr(
        *DOCUMENT_KEY_COLUMNS, "origin AS start", "origin AS end"
    ).schema
    spans = (
        pieces.join(skewed_anchors.lookup(), "anchor", "left_anti")
        .withColumn(
            "shard",
            F.pmod(
                F.xxhash64("anchor"), F.lit(fetched.measured["bytes"] // max_bytes + 1)
            ),
        )
        .groupBy("shard")
        .applyInArrow(lambda shard: _find_repeats_in_shard(shard, window), schema)
    )
    if not skewed_anchors.rows:
        return spans
    skewed_pieces = pieces.join(skewed_anchors.lookup(), "anchor", "left_semi")
    return spans.union(
        _find_repeated_spans(
            skewed_pieces, window, window - (window - anchor_bytes) // 4, scratch
        )
    )


def _find_repeats_in_shard(shard: pa.Table, window: int) -> pa.Table:
    """Find runs of repeated windows. A separator byte, which no valid window covers, stops runs spanning pieces."""
    lengths = shard["length"].to_numpy().astype(np.int64) + 1
    ends = np.cumsum(lengths)
    data = b"\0".join(shard["data"].to_pylist()) + b"\0"
    is_repeated = find_repeated_windows(
        data, np.arange(len(data)) + window < np.repeat(ends, lengths), window
    )
    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    piece_indices = np.searchsorted(ends, run_starts, side="right")
    offsets = (shard["origin"].to_numpy() - (ends - lengths))[piece_indices]
    doc_keys = {name: shard[name].take(piece_indices) for name in DOCUMENT_KEY_COLUMNS}
    return pa.table(
        doc_keys
        | {
            "start": np.int32(run_starts + offsets),
            "end": np.int32(run_stops - 1 + window + offsets),
        }
    )


def _remove_spans(data: bytes, spans: list[dict] | None, as_bytes: bool) -> tuple:
    spans = spans or []
    bounds = [
        0,
        *(bound for span in spans for bound in (span["start"], span["end"])),
        len(data),
    ]
    segments = [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
    text = (
        b"".join(segments)
        if as_bytes
        else "".join(segment.decode(errors="ignore") for segment in segments)
    )
    return text, len(data), len(data) - sum(map(len, segments)), spans


def _split_texts(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct pieces of each batch slice, with their occurrence count in that slice as ``copies``.

    Pieces with an exact duplicate in the slice are resolved locally and emitted as merged runs with ``copies`` = 0, so
    a common passage produces one row per occurrence, and its pieces are shuffled only once per slice.
    """
    for batch in slice_batches(batches):
        id_by_piece, records = {}, []
        for row, data in enumerate(batch["data"].to_pylist()):
            for start, stop, anchor, hits in split_into_pieces(
                data, window, anchor_bytes
            ):
                records.append(
                    (
                        row,
                        start,
                        stop,
                        anchor,
                        hits,
                        id_by_piece.setdefault(data[start:stop], len(id_by_piece)),
                    )
                )
        row, start, stop, anchor, hits, piece_id = (
            np.array(records, np.int64).reshape(-1, 6).T
        )
        first_idx, copies = np.unique(piece_id, return_index=True)[1], np.bincount(
            piece_id
        )
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, id_by_piece), np.uint64
        ).view(np.int64)

        duplicate_idx = np.flatnonzero(copies[piece_id] > 1)
        is_new_run = (np.diff(row[duplicate_idx]) > 0) | (
            start[duplicate_idx[1:]] > stop[duplicate_idx[:-1]]
        )
        start_idx = np.concatenate(
            [first_idx, duplicate_idx[:1], duplicate_idx[1:][is_new_run]]
        )
        stop_idx = np.concatenate(
            [first_idx, duplicate_idx[:-1][is_new_run], duplicate_idx[-1:]]
        )
        source_keys = batch.select(_SOURCE_KEY).take(row[start_idx])
        span_columns = {
            "start": source_keys["origin"].to_numpy() + start[start_idx],
            "length": stop[stop_idx] - start[start_idx],
        }
        piece_columns = {
            "anchor": anchor[first_idx],
            "digest": digests,
            "hits": hits[first_idx] * copies,
            "copies": copies,
        }
        yield pa.record_batch(
            dict(zip(_SOURCE_KEY, source_keys.columns))
            | {name: np.int32(values) for name, values in span_columns.items()}
            | {
                name: np.pad(values, (0, len(start_idx) - len(first_idx)))
                for name, values in piece_columns.items()
            }
        )


def split_into_pieces(
    data: bytes, window: int, anchor_bytes: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(start, stop, anchor, hits)`` for each run of windows with the same anchor.

    ``hits`` counts the positions at which the anchor occurs in the run. Two equal windows contain it at different
    positions, so an anchor with a single hit in the whole corpus cannot be part of a repeat.
    """
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        hashes = _rolling_hashes(
            data[offset : offset + _WINDOWS_PER_BATCH + window - 1], anchor_bytes
        )
        anchors = _sliding_minimum(hashes, window - anchor_bytes + 1)
        anchor_changed = anchors[1:] != anchors[:-1]
        bounds = np.flatnonzero(np.concatenate([[True], anchor_changed, [True]]))
        # If the anchor slides out of the window but the minimum is unchanged, the window contains another occurrence.
        is_new_hit = np.concatenate(
            [[True], anchor_changed | (hashes[: len(anchor_changed)] == anchors[:-1])]
        )
        starts = offset + bounds[:-1]
        stops = offset + bounds[1:] + window - 1
        hits = np.add.reduceat(is_new_hit, bounds[:-1])
        yield from zip(
            *map(np.ndarray.tolist, (starts, stops, anchors[bounds[:-1]], hits))
        )


def _rolling_hashes(chunk: bytes, length: int) -> np.ndarray:
    """Compute a polynomial hash modulo 2**64 of each ``length``-byte substring. Collisions only affect performance."""
    powers, inverse_powers = _hash_base_powers(1 << len(chunk).bit_length())
    prefix_sums = np.zeros(len(chunk) + 1, np.int64)
    np.cumsum(
        np.frombuffer(chunk, np.uint8) * powers[1 : len(chunk) + 1], out=prefix_sums[1:]
    )
    return (prefix_sums[length:] - prefix_sums[:-length]) * inverse_powers[
        : len(prefix_sums) - length
    ]


@cache
def _hash_base_powers(count: int) -> list[np.ndarray]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    return [
        np.cumprod(np.full(count, base, np.uint64)).view(np.int64) for base in bases
    ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
