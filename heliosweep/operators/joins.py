"""Joins, unions and row replication that keep partitions balanced under key skew."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliosweep.functions.numbers import ceil_div
from heliosweep.functions.sql import named
from heliosweep.runtime import BROADCAST_ROWS, SLICE_ROWS, materialise, parallelism

# Caps both the number of salted keys and the number of salts per key. Every unsalted key and every
# salt bucket then holds at most one slice or 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class LookupTable:
    """A materialised table with few rows per key and a known row count, for joining to large DataFrames."""

    frame: DataFrame
    keys: list[str]
    n_rows: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        df = materialise(df)
        return cls(df, list(keys), df.count())

    def attach(
        self, df: DataFrame, how: str = "inner", row_id: str = "run_id"
    ) -> DataFrame:
        """Join to ``df``, broadcasting this table if it is small enough and otherwise salting hot keys by ``row_id``."""
        if self.n_rows <= BROADCAST_ROWS.of(df):
            return df.join(F.broadcast(self.frame), self.keys, how)
        if df.isStreaming:
            # Hot keys cannot be counted up front on a stream; its micro-batches are bounded instead.
            return df.join(self.frame, self.keys, how)
        return salted_join(df, self.frame, self.keys, how, row_id)

    def attach_to_costly(self, df: DataFrame, row_id: str) -> DataFrame:
        """Like ``attach``, but materialise ``df`` before a salted join so hot key detection does not recompute it."""
        return self.attach(
            df if self.n_rows <= BROADCAST_ROWS.of(df) else materialise(df),
            row_id=row_id,
        )


def join_dimension_table(
    df: DataFrame, dim_df: DataFrame, keys: Sequence[str], row_id: str = "run_id"
) -> DataFrame:
    """Left-join a stored dimension table, skipping the count if its size in bytes is within the broadcast row limit."""
    size_bytes = int(dim_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size_bytes <= BROADCAST_ROWS.of(df):
        return df.join(F.broadcast(dim_df), list(keys), "left")
    return LookupTable.of(dim_df, keys).attach(df, "left", row_id)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    row_id: str,
    counts: DataFrame | None = None,
    threshold: int | None = None,
) -> DataFrame:
    """Shuffle join that salts hot keys across tasks and replicates their lookup rows once per salt.

    A key is hot above ``threshold`` rows (default: one slice). ``counts`` may supply a precomputed ``count`` per key.
    """
    key_hash = f"xxhash64({', '.join(keys)}) AS _key_hash"
    threshold = threshold or SLICE_ROWS.of(df)
    key_counts = (
        counts.selectExpr(key_hash, "count")
        if counts
        else df.selectExpr(key_hash).groupBy("_key_hash").count()
    )
    skewed_keys = key_counts.filter(f"count > {threshold}")
    hot_keys = materialise(
        skewed_keys.orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
        .select(
            "_key_hash",
            *named(_n_salts=f"least({ceil_div('count', threshold)}, {_MAX_HOT_KEYS})"),
        )
    )

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = input_df.selectExpr("*", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return joined_df.select("*", *named(_salt=salt_expr)).drop(
            "_key_hash", "_n_salts"
        )

    left = add_salt(df, f"pmod(xxhash64({row_id}), coalesce(_n_salts, 1))")
    right = add_salt(lookup_df, "explode(sequence(0, coalesce(_n_salts, 1) - 1))")
    return left.join(right.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def replicate_rows(
    df: DataFrame, count: str, index_col: str, row_id: Sequence[str]
) -> DataFrame:
    """Repeat each row ``count`` times, numbered from 0 in ``index_col``. Large counts are split across tasks."""
    chunk_size = SLICE_ROWS.of(df)
    chunks = df.filter(f"{count} > 0").select(
        "*", *named(stretch=f"explode(sequence(0L, {count} - 1, {chunk_size}L))")
    )
    n_tasks = max(
        parallelism(df), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        chunks.repartition(n_tasks, *row_id, "stretch")
        .select(
            "*",
            *named(
                {
                    index_col: f"explode(sequence(stretch, least(stretch + {chunk_size}, {count}) - 1))"
                }
            ),
        )
        .drop("stretch")
    )
