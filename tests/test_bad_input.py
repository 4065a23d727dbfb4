"""Unusable records, odd values and dimension quirks."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from golden import dimension_frame, log_frame
from rechargewatch.functions.rates import one_decimal_ratio
from rechargewatch.operators import dimension, enrich, facts, parse

NOTE = (
    '{{"serviceName":"reChargeNotifyReq","requestId":"{rid}","bussinessRst":{rst},'
    '"provinceCode":{code},"chargefee":{fee},"receiveNotifyTime":"{nt}"}}'
)


def note(rid="20260501120000123000001", rst='"0000"', code='"100"', fee='"50"', nt="20260501120003999"):
    return NOTE.format(rid=rid, rst=rst, code=code, fee=fee, nt=nt)


def reasons(spark, values):
    recs = parse.classify_log(log_frame(spark, values))
    return [r["reason"] for r in recs.orderBy("kafka_offset").collect()]


def test_malformed_bodies(spark):
    values = ["{bad", "", "null", "[]", '["sendRechargeReq",1]', '{"a":1,"b"', None, '"text"']
    assert reasons(spark, values) == ["malformed_json"] * len(values)


def test_reasons_take_the_first_failing_check(spark):
    values = [
        note(rid="2024"),                                  # too short
        note(rid="20261301000000999"),                     # month 13
        note(rid="20260501250000999"),                     # hour 25
        note(nt="20241301000000"),                         # impossible notify time
        note(fee='"n/a"'),                                 # success without amount
        note(fee='"1,000"'),
        note(rid="2024", nt="x", fee='"n/a"'),             # id checked first
        note(rst='"9999"', fee='"n/a"'),                   # failure needs no amount
        note(rst="null", fee="null"),
        note(),
    ]
    assert reasons(spark, values) == [
        "bad_request_id",
        "bad_request_id",
        "bad_request_id",
        "bad_notify_time",
        "bad_amount",
        "bad_amount",
        "bad_request_id",
        None,
        None,
        None,
    ]


def test_other_services_are_filtered_not_rejected(spark):
    values = [
        '{"serviceName":" sendRechargeReq","requestId":"x"}',
        '{"requestId":"20260501120000"}',
        '{"serviceName":"heartbeatReq"}',
    ]
    recs = parse.classify_log(log_frame(spark, values)).collect()
    assert [r["kind"] for r in recs] == ["other"] * 3
    assert [r["reason"] for r in recs] == [None] * 3


def test_amount_text_rules(spark):
    fees = ['"0050"', '"19.995"', "19.9", '"-0.005"', '"5."', '".5"', '"n/a"', '"1,000"', '""', '" 5"', "100.0"]
    values = [note(fee=f) for f in fees]
    recs = parse.classify_log(log_frame(spark, values)).orderBy("kafka_offset").collect()
    assert [r["charge_fee"] for r in recs] == [
        Decimal("50.00"),
        Decimal("20.00"),
        Decimal("19.90"),
        Decimal("-0.01"),
        Decimal("5.00"),
        Decimal("0.50"),
        None,
        None,
        None,
        None,
        Decimal("100.00"),
    ]


def test_latency_whole_seconds_and_time_zone_free(spark):
    values = [note(rid="20260501235959999000001", nt="20260502000001001")]
    for zone in ("UTC", "Asia/Shanghai", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        f = facts.notification_facts(parse.classify_log(log_frame(spark, values))).collect()
        assert f[0]["latency_ms"] == 2000
        assert f[0]["day"] == "20260501"
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_numeric_and_empty_province_codes(spark):
    values = [note(code="131"), note(code='""'), note(code="null"), note(code='"999"'), note(code='"100 "')]
    f = facts.notification_facts(parse.classify_log(log_frame(spark, values)))
    dim = dimension.province_dimension(dimension_frame(spark, ["131 Tamberlyn", "100 Beijing"]))
    out = enrich.attach_province(f, dim).orderBy("province_code").collect()
    got = sorted((r["province_code"], r["province"]) for r in out if r["province_code"] is not None)
    assert got == [("", "UNKNOWN"), ("100 ", "UNKNOWN"), ("131", "Tamberlyn"), ("999", "UNKNOWN")]
    assert len(out) == 5


def test_dimension_lines(spark):
    lines = [
        "# code name",
        "101 Varenth",
        "",
        "   ",
        "150",
        "113\tOstmere",
        "171 Ostmere",
        "127  Kalvia",
        "174 Kalvia East district",
        "205 Hallowmere\r",
        "  218 Brisca",
        "113\tOstmere",
        "229 Mörvik",
        "233 Mörvik",
    ]
    dim = dimension.province_dimension(dimension_frame(spark, lines))
    got = {r["province_code"]: r["province"] for r in dim.collect()}
    assert got == {
        "#": "code",
        "101": "Varenth",
        "113": "Ostmere",
        "171": "Ostmere",
        "127": "Kalvia",
        "174": "Kalvia",
        "205": "Hallowmere",
        "218": "Brisca",
        "229": "Mörvik",
        "233": "Mörvik",
    }
    collisions = dimension.province_name_collisions(dim).collect()
    assert sorted((r["province"], r["codes"]) for r in collisions) == [
        ("Kalvia", ["127", "174"]),
        ("Ostmere", ["113", "171"]),
    ]
    audit = dimension.province_dimension_audit(dimension_frame(spark, lines))
    status = {r["line_no"]: r["status"] for r in audit.collect()}
    assert [status[i] for i in (3, 4, 5, 12)] == ["skipped_short"] * 3 + ["repeated"]
    assert status[2] == "loaded"


def test_code_with_two_names_fails(spark):
    dim = dimension.province_dimension(dimension_frame(spark, ["100 Beijing", "100 Peking"]))
    with pytest.raises(PySparkException):
        dim.collect()
    audit = dimension.province_dimension_audit(dimension_frame(spark, ["100 Beijing", "100 Peking"]))
    assert sorted(r["status"] for r in audit.collect()) == ["conflict", "loaded"]


def test_one_decimal_ratio_is_exact_half_up(spark):
    pairs = [(n, d) for d in range(1, 41) for n in range(0, d + 1)] + [(7, 20), (1, 8), (3, 8), (10**12 + 1, 2 * 10**12 + 2)]
    df = spark.createDataFrame(pairs, "n long, d long").select(
        "n", "d", one_decimal_ratio(F.col("n"), F.col("d")).alias("r")
    )
    for r in df.collect():
        tenths = (20 * r["n"] + r["d"]) // (2 * r["d"])
        assert r["r"] == f"{tenths // 10}.{tenths % 10}"
    got = {(r["n"], r["d"]): r["r"] for r in df.collect()}
    assert got[(1, 4)] == "0.3" and got[(7, 20)] == "0.4" and got[(1, 1)] == "1.0" and got[(0, 5)] == "0.0"


def test_arrival_day_is_utc_in_any_session_zone(spark):
    import datetime as dt

    from rechargewatch.operators import analytics
    from rechargewatch.sources.log import LOG_SCHEMA

    # 23:30 UTC on 1 May is already 2 May in Shanghai and still 1 May in Los Angeles.
    ts = dt.datetime(2026, 5, 1, 23, 30, tzinfo=dt.timezone.utc)
    rows = [("recharge-events", 0, 1, ts, note())]
    days = set()
    for zone in ("UTC", "Asia/Shanghai", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        log = spark.createDataFrame(rows, LOG_SCHEMA)
        out = analytics.service_mix_by_day(parse.classify_log(log)).collect()
        days.add(out[0]["arrival_day"])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days == {dt.date(2026, 5, 1)}
