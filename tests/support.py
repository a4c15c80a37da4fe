"""Shared test helpers."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Self

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliosweep import runtime
from heliosweep.plans import sql
from heliosweep.schema import PARAMETERS, numbered_columns
from heliosweep.sources.tables import SCHEMAS

SMALL_SLICE_CONF = {runtime.SLICE_ROWS.key: 48}
NO_BROADCAST_CONF = {
    runtime.BROADCAST_ROWS.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# The ``tables`` fixture runs these two variants only with --thorough, unless a test has one of the marks below.
SAMPLE, SLICED = (
    pytest.param(variant, marks=pytest.mark.thorough)
    for variant in ("sample", "odd, sliced")
)
WITH_SAMPLE_TABLES = pytest.mark.parametrize(
    "tables", ["odd", "sample", SLICED], indirect=True
)
WITH_SLICED_TABLES = pytest.mark.parametrize(
    "tables", ["odd", SAMPLE, "odd, sliced"], indirect=True
)

X, Z, C, S = (numbered_columns(prefix, len(PARAMETERS)) for prefix in "xzcs")


class InputTables:
    """A folder of input tables that can be queried with Spark and with DuckDB."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, str(folder)
        self._duck = duckdb.connect()
        self._duck.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            self._duck.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    @classmethod
    def write(
        cls, spark: SparkSession, folder: Path, rows_by_table: dict[str, list[dict]]
    ) -> Self:
        folder.mkdir(exist_ok=True)
        for name, ddl in SCHEMAS.items():
            table = pa.Table.from_pylist(
                rows_by_table.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
            )
            pq.write_table(table, folder / f"{name}.parquet")
        return cls(spark, folder)

    def changed(
        self, folder: Path, **transforms: Callable[[list[dict]], list[dict]]
    ) -> Self:
        """Copy the tables to ``folder``, applying each transform to the rows of the table it is named after."""
        rows_by_table = {
            name: transforms.get(name, list)(self.rows(name)) for name in SCHEMAS
        }
        return self.write(self.spark, folder, rows_by_table)

    def rows(self, table_name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()

    def run(self, query: Callable[..., DataFrame], *args, **options) -> pd.DataFrame:
        return to_pandas(query(self.spark, self.folder, *args, **options))

    def stated(self, name: str) -> pd.DataFrame:
        """Run the named reference SQL statement in DuckDB and return the result."""
        return self._duck.sql(sql.build_statement(name)).to_arrow_table().to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_same_rows(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    atol: float = 1e-10,
    rtol: float = 1e-12,
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""

    def sort_rows(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values(
            sorted(pdf, key=lambda name: pdf[name].dtype == float), ignore_index=True
        )

    assert list(actual) == list(expected)
    pd.testing.assert_frame_equal(
        sort_rows(actual), sort_rows(expected), check_dtype=False, rtol=rtol, atol=atol
    )


def assert_close(actual, expected, atol: float = 1e-9) -> None:
    np.testing.assert_allclose(
        np.asarray(actual, dtype=float), np.asarray(expected, dtype=float), 1e-9, atol
    )


@contextmanager
def session_options(spark: SparkSession, options: dict) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
