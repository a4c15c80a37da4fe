import pytest
from pyspark.sql import functions as F

from heliosweep.llm.scratch import DRIVER_HEAP_PCT, ScratchDir
from tests.support import session_options


@pytest.mark.parametrize("never", ["false", "hash(id) = hash(id + 1)"])
def test_save_reports_metrics_when_plan_is_optimised_to_empty(spark, never):
    ids_df = spark.range(100)
    with ScratchDir(spark, "test") as scratch:
        empty_df = (
            ids_df.join(F.broadcast(ids_df.filter(never)), "id").groupBy("id").count()
        )
        table = scratch.save(
            empty_df, total=F.sum("count"), any_repeat=F.expr("bool_or(count > 1)")
        )
        assert table.frame.collect() == []
    assert (table.rows, table.measured) == (
        0,
        {"rows": 0, "total": None, "any_repeat": None},
    )


def test_save_triggers_gc_when_driver_heap_exceeds_threshold(spark):
    (
        runtime,
        large_list,
    ) = spark._jvm.java.lang.Runtime.getRuntime(), spark._jvm.java.util.ArrayList(
        capacity := 50_000_000
    )
    runtime.gc()
    used_bytes_before = runtime.totalMemory() - runtime.freeMemory()
    large_list.trimToSize()
    with session_options(spark, {DRIVER_HEAP_PCT.key: 1}), ScratchDir(
        spark, "test"
    ) as scratch:
        scratch.save(spark.range(10))
    assert (
        runtime.totalMemory() - runtime.freeMemory() < used_bytes_before - 2 * capacity
    )
