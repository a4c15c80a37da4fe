from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from heliosweep.runtime import get_checkpoint_root
from heliosweep.sources.store import MissingOutputError, Store
from tests.support import session_options


def test_failed_write_preserves_previous_version(spark, tmp_path):
    store = Store(spark, tmp_path)
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('stop'), id) AS id"
    )
    with pytest.raises(PySparkException):
        store.write("numbers", failing_df)
    with pytest.raises(MissingOutputError):
        store.read("numbers")
    store.write("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        store.append("numbers", failing_df)
    assert store.read("numbers").count() == 3


def test_table_can_be_overwritten_from_itself(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.write("numbers", store.write("numbers", spark.range(5)).filter("id > 2"))
    assert sorted(
        row.id for row in Store(spark, tmp_path).read("numbers").collect()
    ) == [3, 4]


def test_append_supports_schema_evolution(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.append("log", spark.range(1).selectExpr("id", "'a' AS early"))
    combined_df = store.append(
        "log", spark.range(1, 2).selectExpr("id", "2D AS `late.one`")
    )
    assert sorted(map(tuple, combined_df.collect())) == [(0, "a", None), (1, None, 2.0)]


def test_default_store_root_is_under_checkpoint_dir(spark, tmp_path):
    with session_options(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_options(spark, {"spark.checkpoint.dir": tmp_path}):
            assert Store(spark).root.startswith(f"{tmp_path}/")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
