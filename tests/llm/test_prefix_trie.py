import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliosweep.llm.prefix_trie import build_trie
from heliosweep.llm.sparse_table import SparseTable
from tests.llm.support import CONFLICTING_COLUMNS, sorted_rows, random_text, read

STAT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_chars",
    "ends_sha256",
)


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Compute ``STAT_COLUMNS`` for every prefix by materialising all prefixes in a dictionary."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in filter(None, ids_by_prefix):
        children[prefix[:-1]].append(prefix)
    leaf_counts, saved_chars, rows = {}, {}, []
    for prefix, ids in sorted(ids_by_prefix.items(), key=lambda entry: -len(entry[0])):
        leaf_counts[prefix] = sum(map(leaf_counts.get, children[prefix])) or 1
        saved_chars[prefix] = sum(map(saved_chars.get, children[prefix])) + (
            len(ids) - 1
        ) * len(prefix[-1][1] if prefix else "")
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        counts = (
            len(ids),
            len(children[prefix]),
            leaf_counts[prefix],
            saved_chars[prefix],
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        rows.append(
            (
                ids[0],
                len(prefix),
                parent_id,
                *counts,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted_rows(rows)


def make_turns_df(spark, rows: list[tuple]):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.selectExpr(
        "*",
        *(
            f"'further' AS `{name}`"
            for name in (*CONFLICTING_COLUMNS, "path", "step", "depth")
        ),
    )


def figures(trie) -> list[tuple]:
    return sorted_rows(trie.with_end_checksums().select(*STAT_COLUMNS).collect())


@given(st.lists(st.integers(0, 3), min_size=1, max_size=40), st.integers(0, 4))
@settings(deadline=None)
def test_sparse_table_matches_linear_scan(values, threshold):
    table = SparseTable(np.array(values))
    positions = np.arange(len(values) + 1)
    start, stop = np.triu_indices(len(positions), 1)
    assert table.minimum(start, stop).tolist() == [
        min(values[a:b]) for a, b in zip(start, stop)
    ]
    boundaries = [
        -1,
        *(pos for pos, value in enumerate(values) if value < threshold),
        len(values),
    ]
    assert table.extend_right(positions, threshold).tolist() == [
        min(b for b in boundaries if b >= pos) for pos in positions
    ]
    assert table.extend_left(positions, threshold).tolist() == [
        max(b for b in boundaries if b < pos) + 1 for pos in positions
    ]


@pytest.mark.parametrize("limits", ["spark", "as_if_huge"])
def test_highly_branched_trie_with_duplicates_matches_brute_force(
    spark, request, limits
):
    request.getfixturevalue(limits)
    # Synthetic chat turns.
    rng = random.Random(0)
    choices = [("user", "hi"), ("assistant", "hi"), ("user", "😀 é"), ("us", "erhi")]
    ids = rng.sample(range(-300, 3_000), 900)
    conversations = {
        conv_id: rng.choices(choices, [8, 2, 1, 1], k=rng.randint(0, 8))
        for conv_id in ids[:600]
    }
    conversations |= dict.fromkeys(ids[600:], choices[:3])
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    conv_ids_df = spark.createDataFrame([(conv_id,) for conv_id in ids], "conv_id long")
    assert figures(build_trie(make_turns_df(spark, rows), conv_ids_df)) == brute_force(
        conversations
    )


def test_sample_conversations_round_trip_through_trie(sample):
    conversations = defaultdict(list)
    for row in sorted(read(sample, "conversations"), key=lambda row: row["turn"]):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    turns_df = sample.spark.read.parquet(f"{sample.folder}/conversations.parquet")
    trie = build_trie(turns_df)
    assert figures(trie) == brute_force(conversations)
    for node in trie.with_turns(turns_df).collect():
        assert (node.role, node.text) == [(None, None), *conversations[node.conv_id]][
            node.depth
        ]


def test_handles_edge_case_rows(spark):
    # Synthetic chat turns.
    long_text = random_text(0, 40_000)
    rows = [
        (1, None, None, "a"),
        (1, 0, "user", None),
        (2, 5, "", "a"),
        (2, 6, "user", ""),
        (None, 0, "user", "lost"),
    ]
    rows += [(3, 0, "user", long_text)] * 2 + [(4, 0, "user", long_text)]
    rows += [
        (conv_id, turn, "user", "again")
        for conv_id in (5, 6)
        for turn in range(500 + conv_id)
    ]
    expected = dict.fromkeys((1, 2), [("", "a"), ("user", "")])
    expected |= {3: [("user", long_text)] * 2, 4: [("user", long_text)]}
    expected |= {conv_id: [("user", "again")] * (500 + conv_id) for conv_id in (5, 6)}
    assert figures(build_trie(make_turns_df(spark, rows))) == brute_force(expected)
    assert figures(build_trie(make_turns_df(spark, []))) == []


def test_breaks_turn_order_ties_by_content_only(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    nodes_df = build_trie(make_turns_df(spark, rows)).nodes
    assert sorted_rows(nodes_df.select("depth", "n_convs").collect()) == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]
