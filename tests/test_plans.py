"""Tests for the physical plan properties that performance at scale depends on."""

import pytest

from heliosweep.plans.catalog import QUERIES
from heliosweep.sources.tables import read_table
from tests.support import NO_BROADCAST_CONF, assert_same_rows, session_options

PYTHON_PLAN_NODES = ("EvalPython", "InArrow", "InPandas")
CROSS_JOIN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture
def plan_of(odd, capsys):
    def explain(name: str) -> str:
        QUERIES[name](odd.spark, odd.folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["iv_parameter_values", "iv_file_audit"])
def test_parsing_and_relational_queries_avoid_python_udfs_and_cross_joins(
    plan_of, name
):
    plan = plan_of(name)
    assert not [
        operator
        for operator in PYTHON_PLAN_NODES + CROSS_JOIN_NODES
        if operator in plan
    ]


def test_top_k_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 5, Partial" in plan_of("first_steps_per_file")
    assert "TakeOrderedAndProject" in plan_of("plot_subsample")


@pytest.mark.parametrize("options", [{}, NO_BROADCAST_CONF], ids=["small", "large"])
def test_raw_files_are_scanned_and_parsed_once(spark, plan_of, options):
    with session_options(spark, options):
        plan = plan_of("iv_parameter_values")
    assert plan.count("content:binary") == 1 and plan.count("J_MPP") == 1


@pytest.mark.parametrize("name", ["iv_blocks", "target_profile"])
def test_whole_stage_codegen_matches_reference_sql(odd, name):
    codegen_conf = {
        "spark.sql.codegen.factoryMode": "CODEGEN_ONLY",
        "spark.sql.codegen.wholeStage": True,
    }
    with session_options(
        odd.spark, codegen_conf | {"spark.sql.codegen.fallback": False}
    ):
        assert_same_rows(odd.run(QUERIES[name]), odd.stated(name))


def test_kernel_sums_use_no_interpreted_functions(plan_of):
    plan = plan_of("gp_saved_means")
    assert "partial_sum" in plan and not [
        name
        for name in ("lambdafunction", *PYTHON_PLAN_NODES, *CROSS_JOIN_NODES)
        if name in plan
    ]
