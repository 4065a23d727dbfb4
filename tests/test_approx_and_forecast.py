"""Approximate reports within their error bounds, and the forecast against a
brute-force computation over the same facts."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from rechargewatch.plans import queries as q


@pytest.fixture(scope="module")
def facts_rows(spark, sf01):
    return q.notification_facts(spark, sf01).collect()


def test_quantiles_rank_error_within_one_percent(spark, sf01, facts_rows):
    by_day = defaultdict(list)
    for r in facts_rows:
        by_day[r["day"]].append(r["latency_ms"])
    got = {r["day"]: r for r in q.approx_latency_quantiles_by_day(spark, sf01).collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        assert got[day]["order_count"] == n
        for col, quant in (("p50_ms", 0.5), ("p90_ms", 0.9), ("p99_ms", 0.99)):
            target = math.ceil(quant * n)
            lo = max(1, math.ceil(target - 0.01 * n))
            hi = min(n, math.floor(target + 0.01 * n))
            assert got[day][col] in values[lo - 1 : hi], (day, col)


def test_exact_lower_median(spark, sf01, facts_rows):
    by_day = defaultdict(list)
    for r in facts_rows:
        by_day[r["day"]].append(r["latency_ms"])
    got = {r["day"]: r["median_latency_ms"] for r in q.latency_median_by_day(spark, sf01).collect()}
    for day, values in by_day.items():
        values.sort()
        assert got[day] == values[math.ceil(len(values) / 2) - 1]


def test_distinct_ids_within_five_percent(spark, sf01, facts_rows):
    ids = defaultdict(set)
    counts = defaultdict(int)
    for r in facts_rows:
        ids[r["day"]].add(r["request_id"])
        counts[r["day"]] += 1
    for r in q.approx_distinct_request_ids_by_day(spark, sf01).collect():
        exact = len(ids[r["day"]])
        assert r["order_count"] == counts[r["day"]]
        assert abs(r["distinct_request_ids_estimate"] - exact) <= 0.05 * exact


def test_top_provinces_bounds(spark, sf01):
    volume = {r["province"]: r["order_count"] for r in q.province_volume(spark, sf01).collect()}
    n = sum(volume.values())
    tenth = sorted(volume.values(), reverse=True)[min(9, len(volume) - 1)]
    got = {r["province"]: r["est_order_count"] for r in q.approx_top_provinces(spark, sf01).collect()}
    assert len(got) <= 10
    for province, est in got.items():
        assert abs(est - volume[province]) <= 0.01 * n
        assert volume[province] >= tenth - 0.02 * n
    for province, count in volume.items():
        if count > tenth + 0.02 * n:
            assert province in got


def test_forecast_is_the_mean_over_the_whole_log(spark, sf01):
    import datetime as dt

    enriched = q.enriched_facts(spark, sf01).select("day", "request_id", "province").collect()
    days = sorted({r["day"] for r in enriched})
    last = dt.datetime.strptime(days[-1], "%Y%m%d").date()
    span = (last - dt.datetime.strptime(days[0], "%Y%m%d").date()).days + 1
    sums = defaultdict(int)
    for r in enriched:
        sums[(r["request_id"][8:10], r["province"])] += 1
    got = q.hourly_orders_forecast(spark, sf01).collect()
    next_day = (last + dt.timedelta(days=1)).strftime("%Y%m%d")
    assert {r["forecast_day"] for r in got} == {next_day}
    assert {(r["hour_of_day"], r["province"]): r["forecast_orders"] for r in got} == pytest.approx(
        {k: v / span for k, v in sums.items()}
    )


def test_an_order_dated_far_ahead_changes_no_forecast(spark):
    import datetime as dt

    from rechargewatch.operators.forecast import hourly_orders_forecast

    rows = [(f"2026050{d}10", f"2026050{d}", "A", dt.datetime(2026, 5, d, 10)) for d in (1, 2)]
    schema = "request_id string, day string, province string, kafka_ts timestamp"
    want = [("20260503", "10", "A", 1.0, 2)]
    for more in ([], [("2099010110", "20990101", "A", dt.datetime(2026, 5, 2, 10))]):
        assert [tuple(r) for r in hourly_orders_forecast(spark.createDataFrame(rows + more, schema)).collect()] == want
