import string
from fractions import Fraction

from heliosweep.llm import buckets, line_dedup, queries
from heliosweep.llm.buckets import link_buckets, drop_singleton_buckets
from heliosweep.llm.line_dedup import dedup_lines
from heliosweep.llm.minhash import MinHashConfig
from heliosweep.llm.scratch import ScratchDir
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    label_connected_components,
    sorted_rows,
    random_text,
)

MINHASH = MinHashConfig()


def shingles(line: str) -> set[bytes]:
    encoded = line.strip(" ").encode("utf-16-le")
    return {
        encoded[start : start + 14] for start in range(0, max(len(encoded) - 12, 1), 2)
    }


def similar(a: set, b: set) -> bool:
    return Fraction(len(a & b), len(a | b)) >= Fraction(4, 5)


def brute_force(texts: list[str | None]) -> list[tuple]:
    doc_lines = [[] if text is None else text.split("\n") for text in texts]
    line_keys = [
        (doc, pos)
        for doc, lines in enumerate(doc_lines)
        for pos, line in enumerate(lines)
        if line.strip()
    ]
    component_ids = label_connected_components(
        [shingles(doc_lines[doc][pos]) for doc, pos in line_keys], similar
    )
    duplicates = {key for i, key in enumerate(line_keys) if component_ids[i] != i}
    deduped = [
        [line for pos, line in enumerate(lines) if (doc, pos) not in duplicates]
        for doc, lines in enumerate(doc_lines)
    ]
    return [
        (n, text and "\n".join(deduped[n]), len(doc_lines[n]) - len(deduped[n]))
        for n, text in enumerate(texts)
    ]


def test_keeps_one_line_per_component(spark, generated_code):
    banner = random_text(1, 30)
    long_line = random_text(2, 20_000)
    mutation_chain = [random_text(3, 40)]
    for step in range(8):
        mutation_chain.append(mutate_text(mutation_chain[-1], step))
    texts = [
        f"{random_text(10 + i, 12)}\n\n{mutate_text(banner, i, i % 4)}\n  ok "
        for i in range(40)
    ]
    texts += [
        "\n".join(mutation_chain[::2]),
        "\n".join(mutation_chain[1::2]),
        long_line,
        mutate_text(long_line, 0, 300),
        *EDGE_CASE_TEXTS * 2,
    ]
    result_df = dedup_lines(documents(spark, enumerate(texts)))
    assert sorted_rows(result_df.collect()) == sorted_rows(brute_force(texts))


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, "a\nb"), (1, "b\nc\nc"), (1, "b\nc\nc"), (2, "d\na"), (2, "b\ne")]
    actual = dedup_lines(
        documents(spark, rows), keep=["doc_id", "positions", "a.b"]
    ).collect()
    expected = [(None, "a\nb", 0), (1, "c", 2), (1, "c", 2), (2, "d", 1), (2, "e", 1)]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, "further", "further", *rest) for doc_id, *rest in expected
    )


def test_bucket_components_match_all_pairs_comparison(spark, as_if_huge):
    """Sliding windows match only their neighbours, exactly at the threshold, so few of them match the pivot."""
    lines = [
        string.ascii_letters[start : start + 15]
        for start in (*range(12), *range(13, 20), 30, 32)
    ]
    shingle_sets = list(map(shingles, lines))
    items_df = spark.createDataFrame(
        [(n, 1, line) for n, line in enumerate(lines)],
        "node long, copies long, item string",
    )
    with ScratchDir(spark, "test") as scratch:
        members = scratch.save(items_df.selectExpr("0L AS bucket", "node"))
        roots = dict(
            link_buckets(
                members, scratch.save(items_df), MINHASH.compare, 0.8, scratch
            ).frame.collect()
        )
    assert [
        roots.get(node, node) for node in range(len(shingle_sets))
    ] == label_connected_components(shingle_sets, similar)


def test_templated_lines_are_pruned_before_pairwise_comparison(spark, monkeypatch):
    template = random_text(0, 30)[:100]
    lines = [template + random_text(n + 1, 9)[:20] for n in range(300)]
    lines += [lines[7][:-3], lines[9] + "!", lines[9] + "!?"]
    items_df = spark.createDataFrame(
        [(n, int(n == 0), line) for n, line in enumerate(lines)],
        ["node", "copies", "item"],
    )
    original_find_links = buckets._links_between_components
    candidate_nodes = []

    def spy_find_links(members, threshold):
        candidate_nodes.extend(
            row.node for row in members.filter("NOT is_loner").collect()
        )
        return original_find_links(members, threshold)

    monkeypatch.setattr(buckets, "_links_between_components", spy_find_links)
    with ScratchDir(spark, "test") as scratch:
        members = scratch.save(items_df.selectExpr("0L AS bucket", "node"))
        roots = dict(
            link_buckets(
                members, scratch.save(items_df), MINHASH.compare, 0.8, scratch
            ).frame.collect()
        )
    shingle_sets = list(map(shingles, lines))
    assert [
        roots.get(node, node) for node in range(len(shingle_sets))
    ] == label_connected_components(shingle_sets, similar)
    assert sorted(candidate_nodes) == [7, 9, 300, 301, 302]


def test_query_handles_populated_and_empty_tables(spark, tmp_path):
    for name, texts in (
        (
            "some",
            [f"{random_text(1, 30)}\nown", mutate_text(random_text(1, 30), 0), None],
        ),
        ("none", []),
    ):
        documents(spark, list(enumerate(texts))).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        result_df = queries.deduplicated_lines(spark, f"{tmp_path}/{name}")
        assert sorted_rows(result_df.collect()) == sorted_rows(brute_force(texts))


def test_short_lines_at_threshold_have_high_recall_despite_sparse_signatures(
    spark, generated_code
):
    texts = [
        (random_text(n, 30)[: 6 + 10 * shift], shift)
        for n, shift in enumerate([1, 2, 3, 5] * 500)
    ]
    pairs = [(text[:-shift], text[shift:]) for text, shift in texts]
    lines_df = spark.createDataFrame(
        list(enumerate(line for pair in pairs for line in pair)),
        "node long, line string",
    )
    entries_df = MINHASH.buckets(MINHASH.sign(lines_df)).selectExpr(
        "bucket", "node div 2 AS pair"
    )
    collisions_df = entries_df.groupBy("bucket", "pair").count().filter("count = 2")
    assert collisions_df.select("pair").distinct().count() > 0.99 * len(pairs)


def test_dropping_singletons_keeps_skewed_and_small_buckets(spark):
    entries_df = spark.range(30_000).selectExpr(
        "CASE WHEN id < 10000 THEN -1 WHEN id < 10002 THEN -2 ELSE id END bucket",
        "id node",
    )
    with ScratchDir(spark, "test") as scratch:
        assert dict(
            drop_singleton_buckets(entries_df, scratch)
            .frame.groupBy("bucket")
            .count()
            .collect()
        ) == {-1: 10_000, -2: 2}


def test_lsh_banding_has_high_recall_near_threshold(spark, generated_code, capsys):
    pairs = [
        (text := random_text(i, 16 * (1 + i % 4)), mutate_text(text, i, 1 + i % 4))
        for i in range(1_500)
    ]
    shingle_sets = [tuple(map(shingles, pair)) for pair in pairs]
    borderline_pairs = [
        pair
        for pair, (a, b) in zip(pairs, shingle_sets)
        if 0.8 <= len(a & b) / len(a | b) < 0.84
    ]
    lines_df = spark.createDataFrame(
        list(enumerate(line for pair in borderline_pairs for line in pair)),
        "node long, line string",
    )
    entries_df = MINHASH.buckets(MINHASH.sign(lines_df))
    collisions_df = (
        entries_df.selectExpr("bucket", "node div 2 AS pair")
        .groupBy("bucket", "pair")
        .count()
        .filter("count = 2")
    )
    assert len(borderline_pairs) > 400 and collisions_df.select(
        "pair"
    ).distinct().count() > 0.99 * len(borderline_pairs)
    entries_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_compare_returns_set_sizes_and_symmetric_difference(spark):
    text = random_text(1, 30)
    pairs = [
        (text, text),
        (text * 2, text),
        (text, text * 2),
        (mutate_text(text, 1, 3), text),
        ("ab", text),
        ("a" * 9, "a"),
    ]
    rows = [(n, n, *pair) for n, pair in enumerate(pairs)]
    compared_df = MINHASH.compare(
        spark.createDataFrame(rows, ["node", "pivot", "item", "pivot_item"])
    )
    actual = compared_df.selectExpr(
        "node", "size", "pivot_size", "size(changes)"
    ).collect()
    shingle_sets = [tuple(map(shingles, pair)) for pair in pairs]
    assert sorted_rows(actual) == [
        (n, len(a), len(b), len(a ^ b)) for n, (a, b) in enumerate(shingle_sets)
    ]


def test_empty_bands_do_not_cause_bucket_collisions(spark, generated_code):
    rows = [(n, letter * 500) for n, letter in enumerate(string.ascii_letters)]
    entries = MINHASH.buckets(
        MINHASH.sign(spark.createDataFrame(rows, ["node", "line"]))
    ).collect()
    assert len({entry.bucket for entry in entries}) == len(entries) >= len(rows)


def test_deduplicates_repeated_patterns_regardless_of_repeat_count(
    spark, generated_code
):
    # Synthetic boilerplate.
    patterns = ["=", "-*", "The", "Buy now!", "Subscribe to our newsletter."]
    texts = [pattern * n_repeats for pattern in patterns for n_repeats in (3, 10, 100)]
    result_df = dedup_lines(documents(spark, enumerate(texts)))
    assert sorted_rows(result_df.collect()) == sorted_rows(brute_force(texts))


def test_identical_shingle_sets_share_every_band(spark, generated_code):
    patterns = ["=====", "abcd", random_text(1, 4), random_text(2, 15)]
    lines = [
        pattern * n_repeats for pattern in patterns for n_repeats in (3, 10, 100, 2_000)
    ]
    entries = MINHASH.buckets(
        MINHASH.sign(spark.createDataFrame(list(enumerate(lines)), ["node", "line"]))
    ).collect()
    buckets_by_node = [
        {entry.bucket for entry in entries if entry.node == node}
        for node in range(len(lines))
    ]
    assert all(
        len(bucket_ids) == MINHASH.bands
        and bucket_ids == buckets_by_node[node // 4 * 4]
        for node, bucket_ids in enumerate(buckets_by_node)
    )


def test_groups_only_exact_duplicates_and_lines_sharing_a_bucket(spark, generated_code):
    duplicate_line = random_text(1, 30)
    similar_lines = [random_text(2, 40), random_text(2, 40) + "!"]
    texts = [
        duplicate_line,
        duplicate_line,
        *similar_lines,
        *(letter * 50 for letter in string.ascii_letters),
    ]
    lines_df = documents(spark, enumerate(texts)).selectExpr(
        "doc_id",
        "0L AS text_hash",
        "0 AS position",
        "text AS line",
        "xxhash64(text) AS node",
    )
    with ScratchDir(spark, "test") as scratch:
        nodes = dict(
            line_dedup._group_lines(lines_df, MINHASH, scratch)
            .select("doc_id", "node")
            .collect()
        )
    assert (
        sorted(nodes) == [0, 1, 2, 3] and nodes[0] == nodes[1] != nodes[2] == nodes[3]
    )


def test_parity_bits_capture_most_differences_between_long_lines(spark):
    pivot_diffs_df = spark.range(20).selectExpr(
        "id AS node",
        "-1L AS pivot",
        "transform(sequence(1, 300), n -> xxhash64(id, n)) AS changes",
    )
    popcount_expr = " + ".join(
        f"bit_count({column})" for column in buckets._PARITY_COLUMNS
    )
    assert all(
        200 <= bound <= 300
        for [bound] in buckets._compute_parity_bits(pivot_diffs_df)
        .selectExpr(popcount_expr)
        .collect()
    )
