import random
import re

import xxhash

from heliosweep.llm import queries
from heliosweep.llm.components import union_find
from heliosweep.llm.scratch import ScratchDir
from heliosweep.llm.simhash import (
    drop_near_duplicates,
    hamming_links,
    simhash,
    simhash_components,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    label_connected_components,
    sorted_rows,
    random_text,
    read,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return sum(
        (2 * column.count("1") > len(bits)) << 63 - pos
        for pos, column in enumerate(zip(*bits))
    )


def near(a: int, b: int) -> bool:
    return (a ^ b).bit_count() <= 4


def test_fingerprints_match_reference_implementation():
    for text in [
        *EDGE_CASE_TEXTS,
        "One Two",
        "a b c d e",
        "ÄB\x0bc\x0cd\x1ce",
        random_text(0, 70_000),
    ]:
        assert simhash((text or "").encode(), 4) % 2**64 == reference_simhash(text)


def test_sample_documents_match_brute_force(sample):
    rows = sorted(
        (row["doc_id"], reference_simhash(row["text"]))
        for row in read(sample, "documents")
    )
    component_ids = label_connected_components(
        [fingerprint for _, fingerprint in rows], near
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", rows[root][0])
        for (doc_id, fingerprint), root in zip(rows, component_ids)
    ]
    assert sorted_rows(
        queries.simhash_duplicates(sample.spark, sample.folder).collect()
    ) == sorted_rows(expected)


def test_hamming_links_preserve_components_in_skewed_buckets(spark, as_if_huge):
    rng = random.Random(0)
    centres = [rng.getrandbits(63) for _ in range(3)]
    fingerprints = sorted(
        {
            rng.choice(centres)
            ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 4)))
            for _ in range(120)
        }
    )
    with ScratchDir(spark, "test") as scratch:
        nodes = scratch.save(
            spark.createDataFrame([(value,) for value in fingerprints], "node long")
        )
        roots = dict(
            union_find(hamming_links(nodes, 4, scratch), scratch).frame.collect()
        )
    assert [roots.get(value, value) for value in fingerprints] == [
        fingerprints[root] for root in label_connected_components(fingerprints, near)
    ]


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    text = random_text(1, 3_000)
    rows = [
        (None, text),
        (7, mutate_text(text, 0)),
        (8, text),
        (3, None),
        (4, " "),
        (5, "twice"),
        (5, "twice"),
        (None, "alone"),
    ]
    docs_df = documents(spark, rows)
    expected_components = [
        (None, 7),
        (7, 7),
        (8, 7),
        (3, 3),
        (4, 3),
        (5, 5),
        (5, 5),
        (None, None),
    ]
    assert sorted_rows(
        simhash_components(docs_df).drop("fingerprint").collect()
    ) == sorted_rows(expected_components)
    assert sorted_rows(drop_near_duplicates(docs_df).collect()) == sorted_rows(
        documents(spark, rows[1::2]).collect()
    )
    assert simhash_components(documents(spark, [])).collect() == []
