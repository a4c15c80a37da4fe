"""Byte-level BPE as a monoid: a string is encoded by joining the encodings of its halves.

The join relies on one invariant: until a merge crosses a token boundary, the bytes on each side merge exactly as they
would in isolation. A token sequence is therefore the encoding of its bytes if and only if the same holds for every
adjacent pair. Once re-encoding a window around the boundary leaves its first and last tokens unchanged, every adjacent
pair lies in the left encoding, the window or the right encoding, so the joined sequence is correct.
"""

import base64
import re
import struct
import sys
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliosweep.llm.texts import decode_utf8, map_rows, utf8
from heliosweep.llm.vocabularies import SPLIT_PATTERN, make_worker_cached_loader

# When full, the caches use about 350 MB in total per worker.
_MATCH_CACHE_SIZE = 1_300_000
_PART_CACHE_SIZE = 650_000
_MAX_CACHED_LENGTH = 32
_LEAF_TOKENS = 1_024
_NO_MERGE = 1 << 62
_CLASSES = (r"\p{L}", r"\p{N}", r"\s")
_OTHERS = r"[^\s\p{L}\p{N}]"

type Tokens = tuple[int, ...]


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    keep: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Encode each row's full ``text`` into token ``ids``, using a rank file in tiktoken format.

    Each match of ``pattern`` is encoded separately, with no special tokens. Null and empty texts produce no ids.
    With ``round_trip``, a ``decoded`` column holds the bytes decoded from the ids.
    """
    get_tokenizer = make_worker_cached_loader(
        docs.sparkSession, ranks_path, ByteBpe, pattern
    )

    def encode(data: bytes) -> tuple:
        ids = get_tokenizer().encode(decode_utf8(data))
        return (ids, get_tokenizer().decode(ids)) if round_trip else (ids,)

    return map_rows(
        docs, keep, [utf8()], encode, "ids array<int>" + ", decoded binary" * round_trip
    )


def decode_ids(
    encoded_df: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` into ``decoded`` bytes; null if the array is null or has a null or unknown id."""
    get_tokenizer = make_worker_cached_loader(
        encoded_df.sparkSession, ranks_path, ByteBpe, SPLIT_PATTERN
    )

    def decode(ids: list[int] | None) -> tuple:
        return (
            (
                get_tokenizer().decode(ids)
                if ids is not None and get_tokenizer().knows(ids)
                else None
            ),
        )

    return map_rows(encoded_df, keep, [F.col("ids")], decode, "decoded binary")


def make_pretokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that finds all matches of ``pattern`` in a text.

    Regex libraries use different Unicode versions, so the default pattern's character classes are expanded to
    tiktoken's code point ranges. ``re`` has lookup tables only for the Basic Multilingual Plane (BMP), so BMP-only
    texts use a faster pattern that omits the other planes.
    """
    if pattern != SPLIT_PATTERN:
        return regex.compile(pattern).findall

    def compile_expanded_pattern(max_code_point: int) -> Callable[[str], list[str]]:
        letter, number, space = (
            "".join(
                rf"\U{start:08x}-\U{min(end, max_code_point):08x}"
                for start, end in _code_point_ranges(name)
                if start <= max_code_point
            )
            for name in _CLASSES
        )
        class_ranges = dict(zip(_CLASSES, (letter, number, space)))
        class_ranges |= {r"\S": f"^{space}", _OTHERS: f"^{letter}{number}{space}"}
        expanded_pattern = re.sub(
            "|".join(map(re.escape, class_ranges)),
            lambda match: f"[{class_ranges[match[0]]}]",
            pattern,
        )
        return re.compile(expanded_pattern).findall

    findall_bmp = compile_expanded_pattern(0xFFFF)
    findall_unicode = compile_expanded_pattern(sys.maxunicode)
    return lambda text: (
        findall_bmp(text)
        if len(text.encode("utf-16-le")) == 2 * len(text)
        else findall_unicode(text)
    )


@cache
def _code_point_ranges(character_class: str) -> list[tuple[int, int]]:
    """Return a character class's code point ranges, using a tiktoken encoding that skips non-matching characters."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_encoding = tiktoken.Encoding(
        character_class,
        pat_str=character_class,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    all_chars = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = (
        all_chars[(all_chars < 0xD800) | (all_chars > 0xDFFF)]
        .tobytes()
        .decode("utf-32-le")
    )
    code_points = np.frombuffer(
        bytes(class_encoding.encode_ordinary(all_chars)).decode().encode("utf-32-le"),
        "<u4",
    )
    return [
        (int(run[0]), int(run[-1]))
        for run in np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    ]


class _BoundedCache(dict):
    """Memoizes a function for short keys. When full, evicts the newest entries, which tend to be the least frequent."""

    def __init__(self, function, capacity: int):
        self._function = function
        self._capacity = capacity

    def __missing__(self, key):
        value = self._function(key)
        if len(key) <= _MAX_CACHED_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4):
                    self.popitem()
            self[key] = value
        return value


class ByteBpe:
    """Byte-level BPE tokenizer built from a rank file with one Base64-encoded token and its rank per line."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        entries = map(bytes.split, filter(None, rank_file.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._bytes = {rank: token for token, rank in self._ranks.items()}
        self._by_id = np.array(
            list(map(self._bytes.get, range(max(self._bytes) + 1))), dtype=object
        )
        self._split = make_pretokenizer(pattern)
        self._matches = _BoundedCache(self._encode_match, _MATCH_CACHE_SIZE)
        self._halves = _BoundedCache(self._reduce, _PART_CACHE_SIZE)
        self._windows = _BoundedCache(self._re_encode, _PART_CACHE_SIZE)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(self._matches.__getitem__, self._split(text))), np.int32
        )

    def decode(self, ids: Sequence[int]) -> bytes:
        if len(ids) <= _LEAF_TOKENS:
            return b"".join(self._by_id.take(ids).tolist())
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])

    def knows(self, ids: Sequence[int]) -> bool:
        return all(map(self._bytes.__contains__, ids))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of the concatenated strings. Associative, with identity ``()``."""
        if not left or not right:
            return left + right
        left_width = right_width = 1
        while True:
            window = left[-left_width:] + right[:right_width]
            reencoded = self._windows[window]
            left_stable = left_width >= len(left) or reencoded[0] == window[0]
            right_stable = right_width >= len(right) or reencoded[-1] == window[-1]
            if left_stable and right_stable:
                return left[:-left_width] + reencoded + right[right_width:]
            left_width *= 1 if left_stable else 2
            right_width *= 1 if right_stable else 2

    def _encode_match(self, match: str) -> bytes:
        """Encode a match as packed ids. A match in the vocabulary maps to its token, even if no merges produce it."""
        data = match.encode()
        ids = (self._ranks[data],) if data in self._ranks else self._reduce(data)
        return struct.pack(f"{len(ids)}i", *ids)

    def _reduce(self, data: bytes) -> Tokens:
        if len(data) <= 1:
            return (self._ranks[data],) if data else ()
        middle = len(data) // 2
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def _re_encode(self, window: Tokens) -> Tokens:
        """Run standard BPE on a window's bytes: repeatedly merge the lowest-ranked adjacent pair, leftmost first."""
        data = b"".join(map(self._bytes.__getitem__, window))
        get_rank = self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        pair_ranks = [
            get_rank(data[i : i + 2], _NO_MERGE) for i in range(len(data) - 1)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE)
        return tuple(map(self._ranks.__getitem__, parts))
