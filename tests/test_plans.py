"""Plan shape: built-in expressions only, no cartesian products, pruned scans."""

import pytest

from tillroll import catalog


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NAMES = [
    "top_brands_by_month", "new_user_brand_spend", "reconcile_receipt_totals", "receipt_summary",
    "user_activity_summary", "state_spend_summary", "brand_monthly_metrics", "orphan_barcodes",
    "exclude_non_production", "missing_profile", "brand_from_description", "avg_spend_by_status",
]


@pytest.mark.parametrize("name", NAMES)
def test_no_python_udf_or_cartesian(spark, data_dir, name):
    plan = plan_text(getattr(catalog, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_summary_reads_headers_without_exploding(spark, data_dir):
    plan = plan_text(catalog.receipt_summary(spark, f"{data_dir}/sf0.001"))
    assert "Generate" not in plan


def test_brand_join_is_broadcast_and_scan_is_pruned(spark, data_dir):
    plan = plan_text(catalog.category_spend_by_month(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    ids = catalog.Model(spark, f"{data_dir}/sf0.001").user_records.select("USER_ID").distinct()
    assert "ReadSchema: struct<_id:string>" in plan_text(ids)
    names = catalog.Model(spark, f"{data_dir}/sf0.001").brands.select("BRAND_NM")
    assert "ReadSchema: struct<name:string>" in plan_text(names)
