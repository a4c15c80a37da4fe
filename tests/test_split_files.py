"""Tests that split reads return the same rows as whole-file reads, using synthetic files."""

import random
import re

import pytest

from heliosweep.plans import ingest as queries
from heliosweep.runtime import WHOLE_FILE_BYTES
from heliosweep.sources import csv
from heliosweep.sources.files import read_files
from heliosweep.sources.store import Store
from tests.awkward import block
from tests.support import assert_same_rows, session_options

BLOCK_MARKER = "Batch simulation #"


def split_read_conf(split_bytes: int) -> dict:
    return {
        WHOLE_FILE_BYTES.key: 20,
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": 0,
    }


@pytest.mark.parametrize(
    "query",
    [queries.ingest_iv_files, queries.load_csv_exports, queries.infer_csv_schema],
)
def test_queries_match_reference_sql(odd, query):
    with session_options(odd.spark, split_read_conf(400)):
        assert_same_rows(odd.run(query), odd.stated(query.__name__))


def test_csv_headers_and_row_numbers_are_preserved_across_splits(spark, tmp_path):
    line_endings = ("\n", "\r\n", "\n\r\n\n", "\r\r\n")
    lines = "".join(
        f'{n},"é, {n}"{"," * (n % 7 == 0)}{line_endings[n % 4]}' for n in range(40)
    )
    (tmp_path / "a.csv").write_bytes(
        f"\ufeff{'\r\n' * 20}No,Note\r\n{lines}9,last\r".encode()
    )
    expected = csv.split_lines(read_files(spark, [str(tmp_path)], "*.csv")).collect()
    with session_options(spark, split_read_conf(29)):
        actual = (
            csv.split_lines(read_files(spark, [str(tmp_path)], "*.csv"))
            .orderBy("row_no")
            .collect()
        )
    assert actual == expected and len(actual) == 42
    assert (actual[-1].names, actual[-1].fields) == (["no", "note"], ["9", "last"])


def test_schema_inference_preserves_all_columns_with_correct_types(odd, tmp_path):
    contents = [
        ',Flag,count,Wide,code,code,Row_No,a.b `c`,unused\n0,TRUE,+3,9223372036854775807,007,x,1," é, ""q"" ",NaN\n',
        "wide,CODE,flag,count,names\n9223372036854775808,true,-INF,,1e3\n1,2\n",
        "header only,count\n",
    ]
    exports = [
        {"export_id": export_id, "study_id": 1, "content": content}
        for export_id, content in enumerate(contents)
    ]
    tables = odd.changed(tmp_path / "tables", csv_exports=lambda _: exports)
    assert_same_rows(
        tables.run(queries.infer_csv_schema, tmp_path),
        tables.stated("infer_csv_schema"),
    )

    df = Store(odd.spark, tmp_path).read("csv_table").orderBy("_export_id")
    assert {
        name: (dtype, values)
        for (name, dtype), values in zip(df.dtypes, zip(*df.collect()))
    } == {
        "_export_id": ("bigint", (0, 1)),
        "_row_no": ("bigint", (1, 1)),
        "unnamed: 0": ("bigint", (0, None)),
        "flag": ("boolean", (True, None)),
        "count": ("bigint", (3, None)),
        "wide": ("double", (2.0**63, 2.0**63)),
        "code": ("string", ("007", "true")),
        "row_no": ("bigint", (1, None)),
        "a.b `c`": ("string", (' é, "q" ', None)),
        "names": ("double", (None, 1_000)),
        "unused": ("double", (None, None)),
        "header only": ("double", (None, None)),
    }
    assert Store(odd.spark, tmp_path).read("csv_quarantine").first() == (
        1,
        2,
        "field_count",
        "1,2",
    )
