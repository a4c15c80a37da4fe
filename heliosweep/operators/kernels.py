"""Helpers for applying NumPy kernels to grouped DataFrames via Arrow. Callers must keep group sizes bounded."""

from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from heliosweep.runtime import settle_worker, ship_package

# More tasks per stage would only add scheduler overhead; beyond this limit each task processes more groups.
_MAX_TASKS = 200_000
# Partition offset between groups that differ by one in an outer id. Prime, so that it suits any partition count.
_PARTITION_STRIDE = 11

# A kernel returns its output by column name: arrays, matrices for array columns, or scalars to repeat.
type Columns = dict[str, Any]
type Kernel = Callable[..., Columns | None]


def vector(table: pa.Table, name: str) -> np.ndarray:
    """Return a numeric column as a NumPy array, with nulls as NaN."""
    return table[name].to_numpy()


def get_scalar(table: pa.Table, name: str) -> Any:
    """Return the value of a constant column."""
    return table[name][0].as_py()


def column_to_matrix(table: pa.Table, name: str) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per table row and nulls as NaN."""
    values = table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(table.num_rows, -1)


def table_to_columns(table: pa.Table) -> Columns:
    return dict(zip(table.column_names, table.columns))


def to_arrow_table(columns: Columns | None, schema: pa.Schema) -> pa.Table:
    """Convert kernel output to an Arrow table with the given schema, dropping any extra columns."""
    if columns is None:
        return schema.empty_table()
    values = [columns[name] for name in schema.names]
    n_rows = next((len(value) for value in values if not _is_scalar(value)), 1)
    return pa.table(
        [
            _to_arrow_array(value, field.type, n_rows)
            for value, field in zip(values, schema)
        ],
        schema,
    )


def build_output_schema(
    df: DataFrame, kept: Sequence[str], added_ddl: str
) -> StructType:
    """Build a nullable schema from the ``kept`` columns of ``df`` followed by the fields in ``added_ddl``."""
    dtypes = dict(df.dtypes)
    return StructType.fromDDL(
        ", ".join([*(f"{name} {dtypes[name]}" for name in kept), added_ddl])
    )


def apply_grouped_kernel(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    kernel: Kernel,
    schema: StructType,
    n_tasks: int,
) -> DataFrame:
    """Apply ``kernel`` to each group of one DataFrame or cogroup of two, skipping groups with no rows in the first.

    Key columns in ``schema`` are populated automatically. The task count is fixed because adaptive query
    execution sizes partitions by bytes and would coalesce many expensive groups into one task.
    """
    ship_package(dfs[0].sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def run_kernel(key: tuple, *tables: pa.Table) -> pa.Table:
        settle_worker()
        columns = kernel(*tables) if tables[0].num_rows else None
        key_columns = {name: value.as_py() for name, value in zip(keys, key)}
        return to_arrow_table(columns and {**columns, **key_columns}, arrow_schema)

    first, *rest = (
        _group_round_robin(df, keys, min(max(n_tasks, 1), _MAX_TASKS)) for df in dfs
    )
    if rest:
        return first.cogroup(*rest).applyInArrow(
            lambda key, left, right: run_kernel(key, left, right), schema
        )
    return first.applyInArrow(lambda key, table: run_kernel(key, table), schema)


def _group_round_robin(df: DataFrame, keys: Sequence[str], n_tasks: int) -> GroupedData:
    """Group so that consecutive ids go to different partitions; hash partitioning is uneven when groups are few."""
    integer_keys = [
        key for key in keys if isinstance(df.schema[key].dataType, IntegralType)
    ]
    hash_args = ", ".join(
        f"{key} DIV {n_tasks}" if key in integer_keys else key for key in keys
    )
    offsets = (
        f"{key} % {n_tasks} * {_PARTITION_STRIDE**i}"
        for i, key in enumerate(reversed(integer_keys))
    )
    partition_expr = " + ".join([f"xxhash64({hash_args}) % {n_tasks}", *offsets])
    df = df.selectExpr("*", f"int(pmod({partition_expr}, {n_tasks})) AS task")
    # toDF assigns new attribute ids, avoiding ambiguous columns when both sides of a cogroup share a source.
    return (
        df.toDF(*df.columns)
        .repartitionById(n_tasks, F.expr("task"))
        .groupBy(*keys, "task")
    )


def _is_scalar(value: Any) -> bool:
    return value is None or np.isscalar(value)


def _to_arrow_array(
    value: Any, data_type: pa.DataType, n_rows: int
) -> pa.Array | pa.ChunkedArray:
    if _is_scalar(value):
        return pa.repeat(pa.scalar(value, data_type), n_rows)
    if isinstance(value, (pa.Array, pa.ChunkedArray)):
        return value.cast(data_type)
    if pa.types.is_list(data_type) and n_rows:
        offsets = np.cumsum([0, *map(len, value)], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.array(np.concatenate(value), data_type.value_type), data_type
        )
    return pa.array(value if n_rows else [], data_type)
