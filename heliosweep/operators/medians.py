"""Exact medians for groups of any size.

Spark's exact percentile buffers all distinct values of a group in one task. Clamping values to a range
that contains the middle values preserves the median, so high-cardinality groups are first narrowed with
histograms until few distinct values remain.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heliosweep.functions.numbers import clip
from heliosweep.functions.sql import named
from heliosweep.operators.joins import LookupTable
from heliosweep.runtime import SLICE_ROWS

_N_BUCKETS = 4096


def exact_medians(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``median`` of ``value`` per group, ignoring nulls and averaging the middle two for even counts."""
    df = df.filter("value IS NOT NULL")
    is_high_cardinality = f"n_open > {SLICE_ROWS.of(df)}"
    ranges = df.groupBy(*keys).agg(
        *named(
            lo="min(value)", hi="max(value)", n_open="approx_count_distinct(value, 0.1)"
        )
    )
    bounds = LookupTable.of(ranges.filter(is_high_cardinality), keys)
    if bounds.n_rows:
        while not bounds.frame.filter(is_high_cardinality).isEmpty():
            bounds = LookupTable.of(_narrow_median_range(bounds.attach(df), keys), keys)
        df = bounds.attach(df, "left").select(
            *keys, *named(value=clip("value", "lo", "hi"))
        )
    value_counts = df.groupBy(*keys, "value").count()
    return value_counts.groupBy(*keys).agg(
        *named(median="percentile(value, 0.5, count)")
    )


def _narrow_median_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow ``lo`` and ``hi`` around the median. ``n_open`` counts the rows in that range that may still differ."""
    scale = "if(hi - lo < double('inf'), 1D, 0.5D)"
    fraction = f"coalesce(try_divide(value * {scale} - lo * {scale}, hi * {scale} - lo * {scale}), 0)"
    bucket = f"CASE WHEN value < lo THEN -1 WHEN value > hi THEN {_N_BUCKETS + 1} ELSE floor({fraction} * {_N_BUCKETS}) END"
    partition_by = f"PARTITION BY {', '.join(keys)}"
    median_buckets = (
        df.groupBy(*keys, *named(bucket=bucket))
        .agg(*named(n="count(*)", least="min(value)", greatest="max(value)"))
        .select(
            "*",
            *named(
                through=f"sum(n) OVER ({partition_by} ORDER BY bucket)",
                total=f"sum(n) OVER ({partition_by})",
            ),
        )
        .filter("through >= (total + 1) DIV 2 AND through - n <= total DIV 2")
    )
    # If the two middle values are in different buckets, they are the lower bucket's max and the upper bucket's min.
    return median_buckets.groupBy(*keys).agg(
        *named(
            lo="least(min(greatest), max(least))",
            hi="greatest(min(greatest), max(least))",
            n_open="if(max(least) < min(greatest), sum(n), 0)",
        )
    )
