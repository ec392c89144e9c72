"""Plan checks: no Python in the hot path, filters and columns reach the scan."""

from __future__ import annotations

import pytest

from starfreight import jobs

LINE_JOBS = ["sales_by_category_month", "delay_by_region", "top_customers_by_sales",
             "customer_state_drift", "daily_sales", "summary_kpis", "check_not_null",
             "raw_quality_report", "warehouse_daily_series", "profit_by_region_month"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LINE_JOBS)
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                   "MapInPandas", "PythonUDF"):
        assert marker not in plan


def test_report_prunes_columns_and_pushes_survival_filter(spark, data_root):
    df = jobs.sales_by_category_month(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(order_ts), IsNotNull(ship_ts)]" in plan
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "customer_id" not in read and "category_name" in read


def test_dashboard_reads_only_daily_totals(spark, data_root):
    for name in ("dashboard_payload", "summary_kpis", "actual_vs_predicted"):
        scans = getattr(jobs, name)(spark, f"{data_root}/sf0.001").inputFiles()
        assert scans and all("_daily_totals" in path for path in scans), name
