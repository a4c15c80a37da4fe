"""Connected components of similar sets that share a hash bucket, without materializing all pairs in a bucket."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliosweep.functions.sql import named
from heliosweep.llm.components import find, union_find
from heliosweep.llm.scratch import ScratchDir, MaterializedTable
from heliosweep.operators.joins import salted_join
from heliosweep.runtime import ConfigLimit

# Target number of bucket members per join key; larger buckets are split into tiles.
TILE_MEMBERS = ConfigLimit("spark.heliosweep.llm.tileMembers", 512)

# A bucket is large (``is_crowded``) if its members outside the largest component exceed this fraction of a tile.
_LARGE_BUCKET_FRACTION = 1 / 8
# The parity filter saturates once two sets differ in about half as many elements as there are bits.
_PARITY_COLUMNS = [f"parity{word_idx}" for word_idx in range(16)]


def drop_singleton_buckets(
    entries: DataFrame, scratch: ScratchDir
) -> MaterializedTable:
    """Filter distinct ``(bucket, node)`` rows to the buckets with more than one member."""
    shared_buckets = scratch.save(
        entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return scratch.save(shared_buckets.attach(entries, "bucket", "left_semi", "node"))


def link_buckets(
    members: MaterializedTable,
    items: MaterializedTable,
    compare: Callable[[DataFrame], DataFrame],
    threshold: float,
    scratch: ScratchDir,
) -> MaterializedTable:
    """Return component roots, linking two nodes in the same bucket if their Jaccard similarity meets the threshold.

    ``members`` has ``(bucket, node)`` and ``items`` has ``(node, copies, item)``; see `MinHashConfig` for ``compare``.
    Each member is first compared with its bucket's pivot, the member with the most copies. The pivot is usually the
    original of a near-duplicate cluster and connects it in linear time. Only pairs still in different components are
    compared afterwards, so the result matches an all-pairs comparison exactly. Those comparisons are cheap because the
    symmetric difference of two sets equals that of their small diffs against the pivot (``changes``).
    """
    weighted_df = members.frame.join(
        items.lookup(items.frame.select("node", "copies")), "node"
    )
    pivots_df = weighted_df.groupBy("bucket").agg(
        F.expr("max(struct(copies, node)).node AS pivot")
    )
    pivots = scratch.save(members.compact(pivots_df))
    non_pivots_df = pivots.attach(members.frame, "bucket", "inner", "node").filter(
        "node != pivot"
    )
    pivot_items_df = items.frame.selectExpr("node AS pivot", "item AS pivot_item")
    pair_keys_df = scratch.save(
        members.compact(non_pivots_df.select("node", "pivot").distinct())
    ).frame
    pairs_df = salted_join(
        pair_keys_df, pivot_items_df, ["pivot"], "inner", "node"
    ).join(items.frame, "node")
    pivot_diffs_df = scratch.save(compare(pairs_df)).frame
    matches_pivot = _meets_jaccard_threshold(
        F.col("size") + F.col("pivot_size"), F.size("changes"), threshold
    )
    roots = union_find(
        members.compact(pivot_diffs_df.filter(matches_pivot)).selectExpr(
            "node AS a", "pivot AS b"
        ),
        scratch,
    )

    with_root_df = find(non_pivots_df.withColumn("root", F.col("node")), "root", roots)
    unresolved_buckets = scratch.save(
        members.compact(_find_multi_component_buckets(with_root_df)),
        any_crowded=F.bool_or("is_crowded"),
    )
    if not unresolved_buckets.rows:
        return roots
    unresolved_df = unresolved_buckets.attach(
        with_root_df, "bucket", "inner", "node"
    ).join(_compute_parity_bits(pivot_diffs_df), ["node", "pivot"])
    unresolved_df = scratch.save(members.compact(unresolved_df)).frame
    if unresolved_buckets.measured["any_crowded"]:
        unresolved_df = _flag_isolated_members(
            unresolved_df, pivot_diffs_df, threshold, scratch
        )
    else:
        unresolved_df = unresolved_df.select(
            "*", *named(is_loner="false", lone_tiles="0L")
        )
    return union_find(
        _links_between_components(
            unresolved_df.join(pivot_diffs_df, ["node", "pivot"]), threshold
        ),
        scratch,
        roots,
    )


def _flag_isolated_members(
    members: DataFrame, pivot_diffs_df: DataFrame, threshold: float, scratch: ScratchDir
) -> DataFrame:
    """Flag members of large buckets that have too many unique changes to match one another.

    A change unique to one member of a pivot is in its symmetric difference with every other member. A member is
    isolated (``is_loner``) if such changes exceed its half of the allowed difference, so two isolated members never
    match. This is typical of templated lines, which share buckets without meeting the threshold. Isolated members
    are assigned to ``lone_tiles``, separate from the other members' ``tiles``.
    """
    join_keys = ["node", "pivot"]
    changes_df = pivot_diffs_df.join(
        members.filter("is_crowded"), join_keys, "left_semi"
    ).selectExpr("*", "explode(changes) AS change")
    change_counts_df = changes_df.groupBy("pivot", "change").agg(
        *named(n_owners="count(*)", node="max(node)", size="max(size)")
    )
    unique_counts_df = (
        change_counts_df.filter("n_owners = 1").groupBy(*join_keys, "size").count()
    )
    isolated = scratch.save(
        unique_counts_df.filter(
            ~_meets_jaccard_threshold(F.col("size"), F.col("count"), threshold)
        ).select(*join_keys)
    )
    flags_df = isolated.lookup(isolated.frame.select("*", *named(is_marked="true")))
    flagged_df = members.join(flags_df, join_keys, "left").select(
        "*", *named(is_loner="is_crowded AND is_marked IS TRUE")
    )
    tile_conditions = {"tiles": "NOT is_loner", "lone_tiles": "is_loner"}
    tile_count_exprs = {
        name: f"ceil(count_if({condition}) / {TILE_MEMBERS.of(members)})"
        for name, condition in tile_conditions.items()
    }
    tile_counts = scratch.save(
        flagged_df.groupBy("bucket").agg(*named(tile_count_exprs))
    )
    return tile_counts.attach(flagged_df.drop("tiles"), "bucket", "inner", "node")


def _compute_parity_bits(pivot_diffs_df: DataFrame) -> DataFrame:
    """Compute a 1,024-bit sketch per ``(node, pivot)``; a bit is set if an odd number of ``changes`` map to it."""
    mask_template = f"if(change >> 6 & {len(_PARITY_COLUMNS) - 1} = {{}}, shiftleft(1L, int(change & 63)), 0L)"
    parity_aggs = (
        F.expr(f"bit_xor({mask_template.format(word_idx)}) AS {name}")
        for word_idx, name in enumerate(_PARITY_COLUMNS)
    )
    return (
        pivot_diffs_df.selectExpr("node", "pivot", "explode_outer(changes) AS change")
        .groupBy("node", "pivot")
        .agg(*parity_aggs)
    )


def _meets_jaccard_threshold(
    total_size: Column, diff_size: Column, threshold: float
) -> Column:
    """Test Jaccard similarity via the symmetric difference size. The epsilon keeps rounding from rejecting ties."""
    return diff_size <= total_size * ((1 - threshold) / (1 + threshold) + 1e-12)


def _find_multi_component_buckets(with_root_df: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components, each with its largest component and tile count."""
    num_tiles = F.expr(f"ceil(sum(count) / {TILE_MEMBERS.of(with_root_df)}) AS tiles")
    largest_root = F.expr("max(struct(count, root)).root AS largest")
    is_large = F.expr(
        f"sum(count) - max(count) > {TILE_MEMBERS.of(with_root_df) * _LARGE_BUCKET_FRACTION} AS is_crowded"
    )
    components_by_bucket = (
        with_root_df.groupBy("bucket", "root").count().groupBy("bucket")
    )
    return (
        components_by_bucket.agg(
            num_tiles, largest_root, is_large, F.count("*").alias("parts")
        )
        .filter("parts > 1")
        .drop("parts")
    )


def _links_between_components(members: DataFrame, threshold: float) -> DataFrame:
    """Find cross-component edges by joining members outside a bucket's largest component to every candidate tile.

    The Hamming distance between parity sketches is a lower bound on the symmetric difference, which prunes most pairs.
    """
    index_cols, probe_cols = (
        [f"{name} AS {side}_{name}" for name in ("size", "changes", *_PARITY_COLUMNS)]
        for side in ("host", "guest")
    )
    tile_expr = "if(is_loner, tiles + pmod(hash(node), lone_tiles), pmod(hash(node), tiles)) AS tile"
    index_df = members.selectExpr("bucket", tile_expr, "root AS b", *index_cols)
    num_probes = "tiles + if(is_loner, 0, lone_tiles)"
    probe_df = members.filter(f"root != largest AND {num_probes} > 0").selectExpr(
        "bucket",
        f"explode(sequence(0L, {num_probes} - 1)) AS tile",
        "largest",
        "root AS a",
        *probe_cols,
    )
    diff_lower_bound = " + ".join(
        f"bit_count(guest_{name} ^ host_{name})" for name in _PARITY_COLUMNS
    )
    exact_diff = "2 * size(array_union(guest_changes, host_changes)) - size(guest_changes) - size(host_changes)"
    is_candidate, is_match = (
        _meets_jaccard_threshold(
            F.expr("guest_size + host_size"), F.expr(diff), threshold
        )
        for diff in (diff_lower_bound, exact_diff)
    )
    return probe_df.join(index_df, ["bucket", "tile"]).filter(
        F.when(F.expr("b = largest OR a < b") & is_candidate, is_match)
    )
