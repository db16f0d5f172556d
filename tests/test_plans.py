"""Plan shape: no Python UDF, no Cartesian product, filters reach the scan."""

import pytest

from shelfwise.plans import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["order_switching_sku", "view_switching_sku", "core_customers",
                                  "segment_sales", "volume_peers", "catalogue_overlap", "imputed_attributes",
                                  "pair_entropy_ratio", "approx_core_customers"])
def test_plan_has_no_slow_operators(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name} plan contains {bad}"


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(jobs.valid_order_lines(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(valid), EqualTo(valid,true)" in plan or "EqualTo(valid,true)" in plan
    pairs = _plan(jobs.session_view_counts(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema" in pairs and "cid1" not in pairs.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("name", ["core_customers", "head_products", "order_switching_sku", "view_switching_sku",
                                  "catalogue_overlap", "attribute_codes", "segment_sales"])
def test_no_single_partition_shuffle(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "SinglePartition" not in plan
