"""The closing ledger, on notifications made up for the test and against the
daily totals."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import canon_rows
from rechargewatch.plans import ledger
from rechargewatch.plans import queries as q
from rechargewatch.sources.log import LOG_SCHEMA

BODY = '{"serviceName":"reChargeNotifyReq","requestId":"%s101010","bussinessRst":"0001","receiveNotifyTime":"20260501101010"}'


def test_late_arrivals_become_corrections(spark, scratch_dir):
    path = os.path.join(scratch_dir, "ledger")
    arrivals = [("20260501", 1), ("20260501", 1), ("20260501", 3), ("20260502", 1), ("20260502", 2), ("20260430", 2)]
    log = spark.createDataFrame([("t", 0, i, dt.datetime(2026, 5, d, 23, 59), BODY % day) for i, (day, d) in enumerate(arrivals)], LOG_SCHEMA)

    def entries():
        return sorted((r.day, r.booked_on, r.entry, r.order_count) for r in ledger.read_ledger(spark, path).collect())

    assert ledger.book_day(spark, log, dt.date(2026, 5, 1), path)
    first = [("20260501", "20260501", "closing", 2)]
    assert entries() == [*first, ("20260502", "20260502", "closing", 1)]
    assert ledger.book_day(spark, log, dt.date(2026, 5, 2), path)
    assert not ledger.book_day(spark, log, dt.date(2026, 5, 2), path)
    second = [("20260430", "20260502", "correction", 1), *first, ("20260502", "20260502", "closing", 2)]
    assert entries() == second
    assert ledger.book_day(spark, log, dt.date(2026, 5, 3), path)
    assert entries() == sorted([*second, ("20260501", "20260503", "correction", 1)])


def test_entries_add_up_to_the_daily_totals(spark, sf001):
    booked = ledger.daily_closing_ledger(spark, sf001)
    sums = booked.groupBy("day").agg(*[F.sum(c) for c in ("order_count", "amount", "success_count", "latency_ms")])
    assert canon_rows(sums.collect()) == canon_rows(q.daily_kpis(spark, sf001).collect())
