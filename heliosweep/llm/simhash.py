"""Near-duplicate detection with SimHash, using deletion-variant signatures for the Hamming distance search."""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliosweep.llm.buckets import TILE_MEMBERS
from heliosweep.llm.components import SpanningForest, assign_component_ids, union_find
from heliosweep.llm.scratch import ScratchDir, MaterializedTable
from heliosweep.llm.texts import (
    join_to_documents,
    document_key,
    map_rows,
    passthrough_columns,
    utf8,
)
from heliosweep.runtime import materialise

SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_ENTRIES_PER_SHARD = 50_000
_FINGERPRINTS_PER_TASK = 10_000


def simhash_components(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` share an edge; the search has no false negatives.
    ``component_id`` is the smallest id in the connected component. Texts are never truncated. Null, empty and blank
    texts have fingerprint 0, which is matched like any other. Duplicate rows are preserved, and null ids are never
    used as component ids.
    """
    with ScratchDir(docs.sparkSession, "simhash") as scratch:
        clusters = _cluster_documents(docs, shingle, max_distance, scratch)
        return materialise(
            clusters.selectExpr(
                "doc_id", "node AS fingerprint", "component_id.doc_id AS component_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, from each component of `simhash_components`.

    Ties on id are broken by the smallest text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    with ScratchDir(docs.sparkSession, "simhash") as scratch:
        clusters = _cluster_documents(docs, shingle, max_distance, scratch)
        canonical = clusters.filter(
            "doc_id <=> component_id.doc_id AND text_hash = component_id.text_hash"
        )
        key_counts = scratch.save(
            canonical.groupBy("doc_id", "text_hash").count(),
            repeated=F.expr("count_if(count > 1)"),
        )
        joined, row_count = join_to_documents(
            docs, key_counts.lookup(materialise(key_counts.frame)), "count"
        )
    deduplicated = joined.filter(row_count == 1)
    if key_counts.measured["repeated"]:
        deduplicated = deduplicated.union(
            joined.filter(row_count > 1).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.select(*passthrough_columns(docs.columns, ()))


def simhash(data: bytes, shingle: int) -> int:
    """Compute a text's SimHash as a signed integer: the bitwise majority of the XXH64 hashes of its word shingles.

    Tied bits are 0. Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle`` words forms a single shingle.
    """
    words = data.lower().split()
    shifted_words = [
        itertools.islice(words, offset, None)
        for offset in range(min(shingle, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), itertools.repeat(SEED)
    )
    votes = np.zeros(64, np.int64)
    while digests := b"".join(itertools.islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def variant_masks(max_distance: int) -> list[int]:
    """Return 64 masks, one per bit, each selecting that bit's segment except for the bit itself.

    With ``max_distance // 2 + 1`` segments, two fingerprints within ``max_distance`` differ by at most one bit in some
    segment, so they are equal under at least one mask.
    """
    segments = np.array_split(
        np.uint64(1) << np.arange(64, dtype=np.uint64), max_distance // 2 + 1
    )
    return (
        np.concatenate([np.bitwise_or.reduce(bits) ^ bits for bits in segments])
        .view(np.int64)
        .tolist()
    )


def hamming_links(
    nodes: MaterializedTable, max_distance: int, scratch: ScratchDir
) -> DataFrame:
    """Return edges ``(a, b)`` that span the connected components of the distinct fingerprints in column ``node``.

    Fingerprints that share a variant are bucketed into a cell. A skewed variant is split into tiles, with one cell
    per pair of tiles. Cells are hash-partitioned into evenly sized shards, each of which verifies its candidate pairs
    and returns only a spanning forest of the matches.
    """
    variants = ", ".join(
        f"xxhash64({bit}, node & {mask}L)"
        for bit, mask in enumerate(variant_masks(max_distance))
    )
    repartitioned = nodes.frame.select("node").repartition(
        nodes.rows // _FINGERPRINTS_PER_TASK + 1
    )
    entries = repartitioned.selectExpr("node", f"explode(array({variants})) AS variant")
    sizes = (
        entries.groupBy("variant")
        .count()
        .withColumn("tiles", F.ceil(F.col("count") / TILE_MEMBERS.of(entries)))
    )
    skewed_variants = scratch.save(
        sizes.filter("tiles > 1"), entries=F.expr("coalesce(sum(count * tiles), 0)")
    )
    n_shards = (
        64 * nodes.rows + skewed_variants.measured["entries"]
    ) // _ENTRIES_PER_SHARD + 1
    cells = (
        entries.join(skewed_variants.lookup(), "variant", "left")
        .selectExpr("node", "variant", "coalesce(tiles, 1) AS tiles")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), tiles) AS own",
            "explode(sequence(0L, tiles - 1)) AS other",
        )
        .selectExpr(
            "node", "xxhash64(variant, least(own, other), greatest(own, other)) AS cell"
        )
        .withColumn("shard", F.pmod("cell", F.lit(n_shards)))
    )
    return cells.groupBy("shard").applyInArrow(
        lambda shard: _verify_candidate_pairs(shard, max_distance), "a long, b long"
    )


def _verify_candidate_pairs(shard: pa.Table, max_distance: int) -> pa.Table:
    """Self-join a shard on ``cell`` by sorting and comparing nearby rows; return a spanning forest of the matches."""
    shard = shard.sort_by("cell")
    cells = shard["cell"].to_numpy()
    fingerprints = shard["node"].to_numpy()
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    forest = SpanningForest(len(nodes))
    cell_ends = np.searchsorted(cells, cells, side="right")
    left, offset = np.arange(len(cells)), 1
    while len(left := left[left + offset < cell_ends[left]]):
        matches = left[
            np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        forest.add(node_indices[matches], node_indices[matches + offset])
        offset += 1
    roots = nodes[forest.roots()]
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _cluster_documents(
    docs: DataFrame, shingle: int, max_distance: int, scratch: ScratchDir
) -> DataFrame:
    """Return each row's document key and fingerprint (``node``), with the smallest document key in its component."""
    hash_text = partial(simhash, shingle=shingle)
    keyed = docs.select(*document_key(), "text")
    fingerprints = scratch.save(
        map_rows(
            keyed,
            ["doc_id", "text_hash"],
            [utf8()],
            lambda x: (hash_text(x),),
            "node long",
        )
    )
    min_key = F.expr(
        "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash)) AS first_id"
    )
    nodes = scratch.save(fingerprints.frame.groupBy("node").agg(min_key))
    roots = union_find(hamming_links(nodes, max_distance, scratch), scratch)
    return fingerprints.frame.join(
        assign_component_ids(nodes.frame, roots, scratch), "node"
    )
