"""Detect and collapse periodic runs (consecutively repeated word sequences) of any period in a text.

A run with period q is a span of *matches*, words equal to the word q positions later, followed by q more words. Periods
are searched one octave (p to 2p) at a time. A run in that octave has at least p matches, so it crosses one of the
*boundaries* spaced p words apart. Z-functions at a boundary measure how far the matches extend in each direction, for
all periods at once (Main and Lorentz, 1984). They never look past the neighbouring boundaries, so a document splits
into overlapping tiles that are processed independently. Run fragments are then shuffled by document and period, and
merged.
"""

import itertools
import math
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from heliosweep.functions.sql import named
from heliosweep.llm.scratch import ScratchDir
from heliosweep.llm.texts import (
    DOCUMENT_KEY_COLUMNS,
    join_to_documents,
    document_key,
    slice_batches,
    map_rows,
    merge_spans,
    utf8,
)
from heliosweep.runtime import ConfigLimit, materialise

# Words per tile, excluding overlap. Higher octaves use longer tiles to keep the overlap to at most a third.
TILE_WORDS = ConfigLimit("spark.heliosweep.llm.tileWords", 4_096)

_MIN_BOUNDARIES = 6
# A text's tiles are repartitioned across tasks if its size in bytes exceeds this multiple of TILE_WORDS.
_TILES_PER_GROUP = 64
_NUM_PROBES = 6
_CODE_BYTES = 4
_RESULT_SCHEMA = "text string, n_words long, n_dropped long, runs array<struct<start long, period long, length long>>"


def collapse_runs(
    docs: DataFrame, min_length: int = 12, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Find every maximal run of at least ``min_length`` words and two periods, and keep only its first period.

    Returns one row per input row: ``runs`` (each with its smallest period, sorted by start and then period), ``text``
    (the remaining words joined by spaces), the original ``n_words``, and ``n_dropped``. Runs may overlap and nest; a
    word is dropped if it falls after the first period of any run containing it. Words are split on ASCII whitespace and
    indexed from 0. Texts may be of any length, and null is treated as empty. Ids may be null or non-unique; duplicate
    rows get identical results.
    """
    # Wrapping the text in a generator stops Spark from recomputing a derived text column for the length filters.
    texts = docs.selectExpr("doc_id", "explode(array(text)) AS text").select(
        *document_key(), "text"
    )
    is_long = f"octet_length(text) > {_TILES_PER_GROUP * TILE_WORDS.of(docs)}"
    short, long = (
        _build_tiles(texts.filter(condition), min_length)
        for condition in (f"NOT {is_long}", is_long)
    )
    tiles = short.union(long.repartition(*DOCUMENT_KEY_COLUMNS, "shortest", "first"))
    schema = tiles.selectExpr(
        *DOCUMENT_KEY_COLUMNS, "0L AS period", "0L AS start", "0L AS end"
    ).schema.toNullable()
    match_spans = merge_spans(
        tiles.mapInArrow(_solve_tiles, schema), [*DOCUMENT_KEY_COLUMNS, "period"]
    )
    candidates = match_spans.select(
        *DOCUMENT_KEY_COLUMNS, "start", "period", *named(length="end - start + period")
    )
    with ScratchDir(docs.sparkSession, "periodic-runs") as scratch:
        runs = scratch.save(
            candidates.filter(f"length >= greatest({min_length}, 2 * period)")
        )
        sorted_runs = named(
            runs="sort_array(collect_list(struct(start, period, length)))"
        )
        runs_by_doc = runs.frame.groupBy(*DOCUMENT_KEY_COLUMNS).agg(*sorted_runs)
        joined, runs_col = join_to_documents(
            docs, runs.lookup(materialise(runs_by_doc)), "runs"
        )
    return map_rows(joined, keep, [utf8(), runs_col], _collapse_text, _RESULT_SCHEMA)


def _build_tiles(texts: DataFrame, min_length: int) -> DataFrame:
    """Return one row per octave and tile, with the tile's word ``codes`` starting at word index ``origin``.

    ``shortest`` is the octave's minimum period. Boundaries are spaced ``gap`` apart from ``first`` to ``stop``.
    """
    encoded = map_rows(
        texts,
        DOCUMENT_KEY_COLUMNS,
        [utf8()],
        _encode_words,
        "codes binary, n_words int",
    )
    return (
        encoded.filter(f"n_words >= {max(min_length, 2)}")
        .selectExpr("*", "explode(sequence(0, length(bin(n_words)) - 2)) AS octave")
        .select("*", *named(shortest="shiftleft(1, octave)"))
        .select("*", *named(gap=f"greatest(shortest, {math.ceil(min_length / 2)})"))
        .select(
            "*",
            *named(
                stride=f"gap * greatest({TILE_WORDS.of(texts)} DIV gap, {_MIN_BOUNDARIES})"
            ),
        )
        .selectExpr(
            "*", "explode(sequence(0L, n_words - shortest - 1L, stride)) AS first"
        )
        .select(
            "*",
            *named(
                origin="greatest(first - gap, 0)",
                stop="least(first + stride, n_words - shortest)",
            ),
        )
        .select(
            "*", *named(n_codes="least(stop + gap + 2 * shortest, n_words) - origin")
        )
        .select(
            *(*DOCUMENT_KEY_COLUMNS, "shortest", "gap", "origin", "first", "stop"),
            *named(
                codes=f"substring(codes, int(origin * {_CODE_BYTES} + 1), int(n_codes * {_CODE_BYTES}))"
            ),
        )
    )


def _encode_words(data: bytes) -> tuple[bytes, int]:
    """Encode each word as the index of its first occurrence, so words can be compared without hashing."""
    words = data.split()
    return array("i", map({}.setdefault, words, itertools.count())).tobytes(), len(
        words
    )


def _solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tiles in slice_batches(batches):
        min_periods = tiles["shortest"].to_numpy()
        for octave_tiles in map(
            tiles.filter, min_periods == np.unique(min_periods)[:, None]
        ):
            tile_idx, *span_cols = (
                np.array(list(_find_run_fragments(octave_tiles)), dtype=np.int64)
                .reshape(-1, 4)
                .T
            )
            key_cols = octave_tiles.select(DOCUMENT_KEY_COLUMNS).take(tile_idx).columns
            yield pa.RecordBatch.from_arrays(
                [*key_cols, *span_cols],
                [*DOCUMENT_KEY_COLUMNS, "period", "start", "end"],
            )


def _find_run_fragments(tiles: pa.RecordBatch) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(row, period, start, end)`` for the match spans around each boundary in tiles of a single octave."""
    min_period = tiles["shortest"][0].as_py()
    gap = tiles["gap"][0].as_py()
    origin, first, stop = (
        tiles[name].to_numpy() for name in ("origin", "first", "stop")
    )
    buffers = tiles["codes"].to_pylist()
    offsets = np.cumsum([0, *map(len, buffers)]) // _CODE_BYTES
    codes = np.frombuffer(
        b"".join([*buffers, bytes((2 * min_period + gap) * _CODE_BYTES)]), np.int32
    )

    counts = -((first - stop) // gap)
    tile_idx = np.repeat(np.arange(len(counts)), counts)
    shift = (offsets[:-1] - origin)[tile_idx]
    positions = (
        shift
        + first[tile_idx]
        + gap * (np.arange(len(tile_idx)) - (counts.cumsum() - counts)[tile_idx])
    )
    for boundary in _filter_candidate_boundaries(codes, positions, min_period, gap):
        row = tile_idx[boundary]
        pos = positions[boundary]
        word_idx = positions[boundary] - shift[boundary]
        before = codes[max(pos - gap, offsets[row]) : pos].tolist()
        after = codes[pos : min(pos + 2 * min_period + gap, offsets[row + 1])].tolist()
        for period, n_before, n_after in _find_periodic_matches(
            before, after, min_period, gap
        ):
            yield row, period, word_idx - n_before, word_idx + n_after


def _filter_candidate_boundaries(
    codes: np.ndarray, positions: np.ndarray, min_period: int, gap: int
) -> np.ndarray:
    """Return the boundaries a run may cross: those where, for some period, matches extend half a gap to one side.

    Probing a few positions in that half eliminates nearly all other boundaries without computing a Z-function.
    """
    boundary, period_offset = np.nonzero(
        sliding_window_view(codes, min_period)[positions + min_period]
        == codes[positions, None]
    )
    steps = np.unique(np.linspace(0, gap // 2, _NUM_PROBES + 1).astype(int))[:0:-1]
    candidates = []
    for direction in (1, -1):
        remaining = boundary
        period = min_period + period_offset
        for step in steps:
            probes = positions[remaining] + direction * step
            is_match = codes.take(probes, mode="clip") == codes.take(
                probes + period, mode="clip"
            )
            remaining = remaining[is_match]
            period = period[is_match]
        candidates.append(remaining)
    return np.union1d(*candidates)


def _find_periodic_matches(
    before: list[int], after: list[int], min_period: int, gap: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(period, n_before, n_after)`` for each period in the octave with ``gap`` or more matches at a boundary.

    A period whose repeating unit is itself a repetition is not the smallest period of its run, and is skipped.
    """
    forward = z_function(after)
    backward = z_function(
        [*reversed(before), -1, *reversed(after[: 2 * min_period]), *reversed(before)]
    )
    base_period = 1
    for period in range(min_period, min(2 * min_period, len(after))):
        if not forward[period]:
            continue
        while base_period + forward[base_period] < period:
            base_period += 1
        n_before = backward[-len(before) - period]
        n_after = min(forward[period], gap)
        if n_before + n_after >= gap and (
            base_period == period or period % base_period
        ):
            yield period, n_before, n_after


def z_function(items: list[int]) -> list[int]:
    """Return the length of the longest common prefix of ``items`` and each of its suffixes, in linear time."""
    size, padded = len(items), [*items, None]
    z, left, right = [size] * size, 0, 0
    for i in range(1, size):
        length = min(right - i, z[i - left]) if i < right else 0
        while padded[length] == padded[i + length]:
            length += 1
        z[i] = length
        if i + length > right:
            left, right = i, i + length
    return z


def _collapse_text(data: bytes, runs: list[dict] | None) -> tuple:
    words, kept_words, cursor = data.split(), [], 0
    for start, end in sorted(
        (run["start"] + run["period"], run["start"] + run["length"])
        for run in runs or []
    ):
        kept_words += words[cursor:start]
        cursor = max(cursor, end)
    kept_words += words[cursor:]
    return (
        b" ".join(kept_words).decode(errors="replace"),
        len(words),
        len(words) - len(kept_words),
        runs or [],
    )
