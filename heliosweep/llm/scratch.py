"""Intermediate tables, stored in the shared checkpoint directory so that they survive executor loss."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliosweep.operators.joins import salted_join
from heliosweep.runtime import ConfigLimit, new_scratch_path
from heliosweep.sources.filesystem import literal_path

# Maximum row count for broadcasting one side of a join, assuming narrow rows of a few numeric columns.
BROADCAST_KEYS = ConfigLimit("spark.heliosweep.llm.broadcastKeys", 1_000_000)
# Driver heap size, as a percentage of its maximum, above which garbage collection is triggered after a table write.
DRIVER_HEAP_PCT = ConfigLimit("spark.heliosweep.llm.driverHeapPct", 50)

_ROWS_PER_TASK = 50_000
# Shuffle files are no longer needed once a table is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame written to storage, with its row count and any other metrics computed on it."""

    frame: DataFrame
    rows: int
    measured: dict

    def lookup(self, derived_df: DataFrame | None = None) -> DataFrame:
        """Return this narrow numeric table, or a derived DataFrame no larger than it, for use as one side of a join.

        It is broadcast if it is small. Otherwise both sides are shuffled, and adaptive execution handles skewed keys.
        """
        df = self.frame if derived_df is None else derived_df
        return F.broadcast(df) if self.rows <= BROADCAST_KEYS.of(df) else df

    def attach(
        self,
        df: DataFrame,
        key: str,
        how: str,
        row_id: str,
        derived_df: DataFrame | None = None,
    ) -> DataFrame:
        """Join `lookup` to ``df`` on a possibly skewed key, salting by ``row_id`` unless the lookup is broadcast."""
        if self.rows <= BROADCAST_KEYS.of(df):
            return df.join(self.lookup(derived_df), key, how)
        return salted_join(df, self.lookup(derived_df), [key], how, row_id)

    def compact(self, derived_df: DataFrame | None = None) -> DataFrame:
        """Coalesce this table, or a cheap transformation of it, to a partition count based on its row count."""
        return (self.frame if derived_df is None else derived_df).coalesce(
            self.rows // _ROWS_PER_TASK + 1
        )


@contextmanager
def session_option(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark session config for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def write_table(frame: DataFrame, path: str, **metrics: Column) -> MaterializedTable:
    """Write a DataFrame to a new directory and read it back. ``metrics`` are aggregates to compute on it."""
    with session_option(frame.sparkSession, *_SHUFFLE_CLEANUP_CONF):
        frame.write.parquet(path)
    written_df = frame.sparkSession.read.schema(frame.schema).parquet(
        literal_path(path)
    )
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    [metrics_row] = written_df.agg(F.count("*").alias("rows"), *aggregates).collect()
    _free_driver_memory(frame)
    return MaterializedTable(written_df, metrics_row.rows, metrics_row.asDict())


def _free_driver_memory(frame: DataFrame) -> None:
    """Release the broadcasts of finished queries, which Spark only cleans up on driver garbage collection.

    Every stage, scan and lookup leaves megabytes behind. Over the dozens of tables an operator writes, the JVM would
    grow its heap to the limit instead of collecting them, and would not return that memory to the OS.
    """
    runtime = getattr(frame.sparkSession._jvm, "java.lang.Runtime").getRuntime()
    if 100 * runtime.totalMemory() > DRIVER_HEAP_PCT.of(frame) * runtime.maxMemory():
        runtime.gc()


class ScratchDir:
    """A temporary directory for one operator's intermediate tables, deleted when the ``with`` block exits.

    A result that is read after the block must be checkpointed inside it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._numbers = itertools.count()

    def save(self, frame: DataFrame, **metrics: Column) -> MaterializedTable:
        return write_table(frame, f"{self._folder}/{next(self._numbers)}", **metrics)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
