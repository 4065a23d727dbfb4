"""Reports over the hand-written log, against totals worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from golden import BATCH0, BATCH1, dimension_frame, log_frame
from rechargewatch.operators import dimension, enrich, facts, parse, reports


@pytest.fixture(scope="module")
def golden(spark):
    records = parse.classify_log(log_frame(spark, BATCH0 + BATCH1))
    f = facts.notification_facts(records)
    dim = dimension.province_dimension(dimension_frame(spark))
    return records, f, enrich.attach_province(f, dim), dim


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_daily_kpis(golden):
    _, f, _, _ = golden
    assert rows(reports.daily_kpis(f), "day", "order_count", "amount", "success_count", "latency_ms") == [
        ("20170412", 5, Decimal("1031.00"), 3, 16000),
        ("20170413", 1, Decimal("3000.00"), 1, 0),
    ]


def test_minute_trend(golden):
    _, f, _, _ = golden
    assert rows(reports.minute_trend(f), "minute", "success_count", "order_count") == [
        ("201704120959", 3, 3),
        ("201704121001", 0, 1),
        ("201704122359", 0, 1),
        ("201704130000", 1, 1),
    ]


def test_hourly_province_failures_keep_zero_groups(golden):
    _, _, e, _ = golden
    assert rows(reports.hourly_province_failures(e), "hour", "province", "failure_count") == [
        ("2017041209", "Beijing", 0),
        ("2017041209", "Guangdong", 0),
        ("2017041210", "Guangdong", 1),
        ("2017041223", "Beijing", 1),
        ("2017041300", "上海", 0),
    ]


def test_province_volume_and_top10(golden):
    _, _, e, _ = golden
    vol = reports.province_volume(e)
    assert rows(vol, "province", "success_count", "order_count") == [
        ("Beijing", 2, 3),
        ("Guangdong", 1, 2),
        ("上海", 1, 1),
    ]
    top = reports.province_top10(vol)
    assert rows(top, "rank", "province", "order_count", "success_count", "success_rate") == [
        (1, "Beijing", 3, 2, "0.7"),
        (2, "Guangdong", 2, 1, "0.5"),
        (3, "上海", 1, 1, "1.0"),
    ]


def test_hourly_revenue(golden):
    _, f, _, _ = golden
    assert rows(reports.hourly_revenue(f), "hour", "success_count", "amount") == [
        ("2017041209", 3, Decimal("1031.00")),
        ("2017041210", 0, Decimal("0.00")),
        ("2017041223", 0, Decimal("0.00")),
        ("2017041300", 1, Decimal("3000.00")),
    ]


def test_request_failure_rate(golden):
    records, _, _, dim = golden
    req = enrich.attach_province(facts.request_details(records), dim)
    out = reports.request_failure_rate(reports.request_failure_counts(req))
    assert rows(out, "province", "failure_count", "failure_rate") == [
        ("Beijing", 1, "0.3"),
        ("Guangdong", 0, "0.0"),
    ]


def test_split_batches_add_up(spark, golden):
    """Totals over two batches added together equal totals over the whole log."""
    _, f, _, _ = golden
    parts = []
    for values, first in ((BATCH0, 0), (BATCH1, len(BATCH0))):
        recs = parse.classify_log(log_frame(spark, values, first_offset=first))
        parts.append(reports.daily_kpis(facts.notification_facts(recs)))
    merged = parts[0].unionByName(parts[1]).groupBy("day").sum(
        "order_count", "amount", "success_count", "latency_ms"
    )
    whole = rows(reports.daily_kpis(f), "day", "order_count", "amount", "success_count", "latency_ms")
    got = sorted(tuple(r) for r in merged.collect())
    assert got == whole
