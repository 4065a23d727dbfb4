"""Physical plans: the province join is broadcast, no report evaluates
Python, each body is parsed once and the scan reads only needed columns."""

from __future__ import annotations

import pytest

from rechargewatch.operators import history, parse
from rechargewatch.plans import inputs, oracle
from rechargewatch.plans import queries as q

ENRICHED = [
    "hourly_province_failures",
    "province_volume",
    "province_top10",
    "request_failure_rate",
    "province_daily_volume",
    "latency_stats_by_province",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ENRICHED)
def test_province_join_is_broadcast(spark, sf001, name):
    plan = plan_text(getattr(q, name)(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", sorted(oracle.REPORT_SQL))
def test_no_python_in_report_plans(spark, sf001, name):
    plan = plan_text(getattr(q, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_body_parsed_once(spark, sf001):
    df = q.daily_kpis(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_summary_reads_the_log_once(spark, sf001):
    summed = history.summary(parse.classify_log(inputs.log(spark, sf001)))
    plan = summed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(q.daily_kpis(spark, sf001))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("struct<value:string>" in line for line in read_schema)
