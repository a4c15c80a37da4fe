"""MinHash signatures and exact set differences over the character shingles of lines, using only Spark SQL functions."""

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliosweep.functions.sql import array, named

_BIDS_PER_ROW = 4


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate line detection.

    Each line is a set of shingles of ``shingle`` characters (UTF-16 code units); a shorter line is a single shingle.
    A pair with Jaccard similarity s shares a bucket with probability ``1 - (1 - s ** rows) ** bands``: by default
    99.6% at the threshold and 99.97% at 0.85. Signatures use one-permutation hashing with optimal densification
    (Shrivastava, 2017): each shingle hashes to a single slot, and an empty slot copies the first non-empty slot in its
    own probe sequence. A signature therefore depends only on the set of shingles, not on their frequencies.
    """

    shingle: int = 7
    threshold: float = 0.8
    bands: int = 14
    rows: int = 5

    def sign(self, lines: DataFrame) -> DataFrame:
        """Return one row per distinct ``(node, line)``: the ``node``, its ``copies`` count and a bucket per band.

        Shingling and partial aggregation run in one generated loop, so no text is shuffled and each task emits one row
        for all duplicates of a line. Each ``bid`` column packs a shingle's slot into the upper 32 bits and its rank
        within that slot into the lower 32. Checking which slots to update costs more than hashing, so several shingles
        are checked at once with a bitmask.
        """
        starts = {
            f"bid{n}": f"least(start + {2 * n}, {self._last_start})"
            for n in range(_BIDS_PER_ROW)
        }
        hashes = {
            name: f"shiftrightunsigned({self._hash(start)}, 32) * {self._slots}"
            for name, start in starts.items()
        }
        slot_mask = " | ".join(f"shiftleft(1L, int({name} >> 32))" for name in hashes)

        def build_slot_min(slot: int) -> str:
            ranks = ", ".join(f"{name} ^ {slot << 32}L" for name in hashes)
            min_rank = f"min(least({ranks})) FILTER (WHERE shiftleft(concerned, {63 - slot % 64}) < 0)"
            return f"if({min_rank} < {2**32}, {min_rank}, NULL)"

        by_band = itertools.batched(
            (f"get(filled, {slot})" for slot in range(self._slots)), self.rows
        )
        bands = {
            f"band{band}": f"xxhash64({', '.join(rows)}, {band})"
            for band, rows in enumerate(by_band)
        }
        return (
            lines.select("node", *named(units=_encode_fixed_width("line")))
            .selectExpr(
                "*",
                f"explode_outer(sequence(1, {self._last_start}, {2 * _BIDS_PER_ROW})) AS start",
            )
            .select("node", *named(hashes, is_first="start = 1"))
            .select("*", *named(concerned=slot_mask))
            .groupBy("node")
            .agg(
                *named(
                    copies="count(*) FILTER (WHERE is_first)",
                    minima=array(map(build_slot_min, range(self._slots))),
                )
            )
            .select("node", "copies", *named(filled=self._filled))
            .select("node", "copies", *named(bands))
        )

    def buckets(self, signatures: DataFrame) -> DataFrame:
        """Explode the output of `sign` into one ``(bucket, node)`` row per band."""
        bands = signatures.drop("node", "copies").columns
        return signatures.select(F.explode(F.array(*bands)).alias("bucket"), "node")

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Return the sizes and symmetric difference of the shingle hash sets of ``(node, pivot, item, pivot_item)``."""
        item_hashes = self._hashes("item")
        pivot_hashes = self._hashes("pivot_item")
        size = "pivot_size + size(gained) - size(lost) AS size"
        # array_union preserves order: the pivot's distinct shingles, a zero sentinel, then those only the item has.
        return (
            pairs.selectExpr(
                "node", "pivot", f"{item_hashes} AS a", f"{pivot_hashes} AS b"
            )
            .selectExpr(
                "*",
                "array_union(array_append(b, 0L), a) AS united",
                "array_except(b, a) AS lost",
            )
            .selectExpr("*", "int(array_position(united, 0L)) - 1 AS pivot_size")
            .selectExpr("*", "slice(united, pivot_size + 2, size(united)) AS gained")
            .selectExpr(
                "node", "pivot", size, "pivot_size", "concat(gained, lost) AS changes"
            )
        )

    def _hashes(self, line: str) -> str:
        """Build SQL that hashes a line's shingles. Binding the line to a lambda variable avoids a copy per shingle."""
        hashes = f"transform(sequence(1, {self._last_start}, 2), start -> {self._hash('start')})"
        return f"transform(array({_encode_fixed_width(line)}), units -> {hashes})[0]"

    def _hash(self, start: str) -> str:
        return f"xxhash64(substring(units, {start}, {2 * self.shingle}))"

    @property
    def _last_start(self) -> str:
        return f"greatest(length(units) - {2 * self.shingle - 1}, 1)"

    @property
    def _slots(self) -> int:
        return self.bands * self.rows

    @property
    def _filled(self) -> str:
        """SQL that densifies ``minima``. Each slot probes with its own stride, which visits all slots modulo a prime."""
        prime = next(
            n
            for n in itertools.count(self._slots + 1)
            if all(n % factor for factor in range(2, n))
        )
        strides = array(
            f"struct({n} AS slot, pmod(hash({n}), {prime - 1}) + 1 AS stride)"
            for n in range(self._slots)
        )
        probes = ", ".join(
            f"get(minima, (walk.slot + {step} * walk.stride) % {prime})"
            for step in range(1, prime)
        )
        # Ranks are never negative, so array_contains never finds -1 and returns null exactly when a slot is null.
        has_empty_slots = "array_contains(minima, -1L) IS NULL"
        return f"if({has_empty_slots}, zip_with(minima, {strides}, (own, walk) -> coalesce(own, {probes})), minima)"


def _encode_fixed_width(line: str) -> str:
    """Build SQL that encodes a line as UTF-16LE, whose fixed width allows slicing a shingle without a scan."""
    return f"encode({line}, 'UTF-16LE')"
