"""Rules for single messages and for strict runs.  All messages are made up
for the test; some are damaged on purpose."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.errors import PySparkException

from rechargewatch.operators import analytics, facts, parse
from rechargewatch.plans import strict
from rechargewatch.sinks import counters
from rechargewatch.sources.log import LOG_SCHEMA

GOOD = '{"serviceName":"reChargeNotifyReq","requestId":"20260501101010123","bussinessRst":"0000","chargefee":50,"receiveNotifyTime":"20260501101011123"}'

# Text that would complete an enclosing object or array.
TRAILING = [GOOD + x for x in (',"x":1', ',"body":{"a":1}', ',"end":1', ',"end":1}', ',"end":1},{"a":1', "],[1", ',"end":1}]', "," + GOOD)]


def log(spark, *values):
    return spark.createDataFrame([("t", 0, i, dt.datetime(2026, 5, 1), v) for i, v in enumerate(values)], LOG_SCHEMA)


@pytest.mark.parametrize(
    ("written", "amount"),
    [
        ("50.00", "50.00"),
        ("12345678.90", "12345678.90"),
        ("0.0001", "0.00"),
        ("1.00499999999999999999", "1.00"),
        ('"0050"', "50.00"),
        ("1e3", None),
        ('"50\\n"', None),
        ('"1,000"', None),
    ],
)
def test_amounts_are_read_as_written(spark, written, amount):
    row = parse.classify_log(log(spark, GOOD.replace("50,", written + ","))).first()
    assert row.charge_fee == (amount and decimal.Decimal(amount))
    assert row.reason == (None if amount else "bad_amount")


@pytest.mark.parametrize("value", [GOOD + " junk", GOOD + GOOD, GOOD + "} x", GOOD.replace('"', "'"), GOOD.replace("50", "NaN"), *TRAILING, "[]", "null", "", None, "3"])
def test_invalid_bodies_are_malformed(spark, value):
    assert parse.classify_log(log(spark, value)).first().reason == "malformed_json"


@pytest.mark.parametrize("bad", ["{bad", GOOD.replace("20260501101010123", "x"), '{"serviceName":"sendRechargeReq","requestId":"202605011010","shouldfee":"n/a"}'])
def test_any_reject_stops_a_strict_report(spark, bad):
    def report(values):
        return facts.notification_facts(strict.strict_records(parse.classify_log(log(spark, *values))))

    assert len(report([GOOD]).collect()) == 1
    with pytest.raises(PySparkException, match="rejected record"):
        report([GOOD, bad]).collect()


def test_requests_match_notifications_of_their_id(spark):
    request = '{"serviceName":"sendRechargeReq","requestId":"%s","shouldfee":5,"provinceCode":"%s"}'
    values = [request % ("20260501101010123", "100")] * 3 + [request % ("20260501101010999", "100"), request % ("20260501101010123", "200"), GOOD, GOOD]
    found = analytics.requests_by_code_and_outcome(parse.classify_log(log(spark, *values)))
    assert sorted(map(tuple, found.collect())) == [("100", 4, 3, 3), ("200", 1, 1, 1)]


def test_interrupted_compaction_keeps_totals(spark, scratch_dir, monkeypatch):
    store = counters.ParquetCounterStore(f"{scratch_dir}/counters", "long")
    rows = spark.createDataFrame([("a", "n", 1), ("b", "n", 2)], "key string, field string, value long")
    store.add(rows, "r", 0)
    store.add(rows, "r", 1)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(counters, "publish_through", stop)
        with pytest.raises(RuntimeError):
            store.compact(spark, "r", 1)
    before = sorted(map(tuple, store.read(spark, "r").collect()))
    store.compact(spark, "r", 1)
    store.add(rows, "r", 2)
    assert before == [("a", "n", 2), ("b", "n", 4)]
    assert sorted(map(tuple, store.read(spark, "r").collect())) == [("a", "n", 3), ("b", "n", 6)]


def test_request_durations(spark):
    rows = [
        ("20260501101010", "A", "20260501101010100", "20260501101011350"),
        ("20260501101010", "A", "20260501101010100", "20260501101010000x"),
        ("20260501101010", "A", None, "20260501101010000"),
        ("20260501101010", "B", "20261301101010100", "20260501101010000"),
    ]
    found = analytics.request_duration_by_province(spark.createDataFrame(rows, "request_id string, province string, start_req_time string, end_req_time string"))
    assert sorted(map(tuple, found.collect())) == [("20260501", "A", 3, 2, -100, 1250, 575.0), ("20260501", "B", 1, 0, None, None, None)]


def test_failure_alerts(spark):
    rows = [(f"{h:02}", "A", 100, 5) for h in range(20)] + [("20", "A", 100, 40), ("00", "B", 5, 5), ("00", "C", 5, 0)]
    found = analytics.province_failure_alerts(spark.createDataFrame(rows, "hour string, province string, order_count long, failure_count long"))
    assert [(r.hour, r.province) for r in found.where("is_alert").collect()] == [("20", "A")] and found.count() == len(rows)
