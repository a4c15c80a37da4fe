"""Ranks and running aggregates within groups, without ever sorting a whole group in one task.

Each group is split into ordered slices. One window function runs within each slice, and a second, much
smaller one over the per-slice totals supplies the aggregate of all preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heliosweep.functions.draws import SEED, key_to_uniform, random_key
from heliosweep.functions.sql import named
from heliosweep.operators.joins import LookupTable
from heliosweep.operators.slices import GroupSlices
from heliosweep.runtime import materialise

# SQL templates that combine the aggregate over preceding slices with the one over preceding rows of the same slice.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "max": "greatest({}, {})",
}


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_function: str,
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the ``sum`` or ``max`` of ``value_expr`` over the preceding rows of each group.

    ``df`` must have a ``slice`` column that is non-decreasing along ``order_by``; it is dropped from the result.
    """

    def build_window_expr(
        expr: str, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> str:
        partition_by = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{agg_function}({expr}) OVER ({partition_by} ORDER BY {', '.join(sort_cols)} {frame})"

    slice_keys = [*keys, "slice"]
    slice_totals = df.groupBy(*slice_keys).agg(
        *named(total=f"{agg_function}({value_expr})")
    )
    preceding_totals = slice_totals.select(
        *slice_keys, *named(carried=build_window_expr("total", keys, ["slice"]))
    )
    df = LookupTable.of(
        preceding_totals.filter("carried IS NOT NULL"), slice_keys
    ).attach(df, "left", ", ".join(order_by))
    combined_expr = _COMBINE_TEMPLATES[agg_function].format(
        "carried", build_window_expr(value_expr, slice_keys, order_by)
    )
    return df.select("*", *named({output_col: combined_expr})).drop("slice", "carried")


def with_range_slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``slice`` for any sort order by range partitioning.

    Range boundaries are sampled, so the result is materialised to keep them stable.
    """
    return materialise(
        df.repartitionByRange(*keys, *order_by).selectExpr(
            "*", "spark_partition_id() AS slice"
        )
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position``, each row's zero-based index within its group. ``order_by`` must not produce ties."""
    return with_preceding_aggregate(
        with_range_slice(df, keys, order_by), keys, order_by, "sum", "1L", "position"
    )


def with_random_position(
    df: DataFrame, slices: GroupSlices, purpose: str, seed: int = SEED
) -> DataFrame:
    """Add ``position``, each run's zero-based index in a reproducible random ordering of its group."""
    keyed_df = df.select("*", *named(draw=random_key(purpose, "run_id", seed=seed)))
    if slices.oversize is None:
        position_expr = f"row_number() OVER (PARTITION BY {', '.join(slices.keys)} ORDER BY draw) - 1L"
        return keyed_df.select("*", *named(position=position_expr)).drop("draw")
    sliced_df = slices.assign(keyed_df, key_to_uniform("draw"))
    return with_preceding_aggregate(
        sliced_df, slices.keys, ["draw"], "sum", "1L", "position"
    ).drop("draw", "n_slices")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    A skewed group shuffles only ``n`` rows per task. Spark applies this limit itself for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``; above that, rows are first ranked and filtered per partition.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)}, _task ORDER BY {order_by})"
        partition_ranked_df = df.selectExpr(
            "*", "spark_partition_id() AS _task"
        ).select("*", *named(place=rank_expr))
        df = partition_ranked_df.filter(f"place <= {n}").drop("_task", "place")
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    top_df = df.select("*", *named(place=rank_expr)).filter(f"place <= {n}")
    return top_df.select("*", *named({rank_col: "bigint(place)"})).drop("place")
