"""Order reconciliation, field profile and offset coverage, on messages made up
for the tests and against plain Python over the small tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pytest

from conftest import canon_rows
from rechargewatch.operators import orders, parse, profile
from rechargewatch.plans import inputs
from rechargewatch.sources.log import LOG_SCHEMA

DAY = dt.datetime(2026, 5, 1)


def log(spark, *values):
    rows = [("t", 0, i, DAY + dt.timedelta(minutes=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def request(name, fee, **more):
    return json.dumps({"serviceName": "sendRechargeReq", "requestId": name, "shouldfee": fee, **more})


def notice(name, fee, code="0000", **more):
    return json.dumps({"serviceName": "reChargeNotifyReq", "requestId": name, "bussinessRst": code, "chargefee": fee, "receiveNotifyTime": "20260501101011123", **more})


def test_orders_are_reconciled(spark):
    a, b, c, d, e, f = (f"2026050110101012{i}" for i in range(6))
    values = [
        request(a, 50), request(a, 50), notice(a, "50.00"), notice(a, "50.00"),
        request(b, 10),
        notice(c, 7),
        request(d, 5), notice(d, 5, code="0001"),
        request(e, 5), request(e, 5, n=2), notice(e, 5),
        request(f, 0), notice(f, 3), request(f + " ", 1),
        "{bad", notice("x", 3),
    ]
    found = {r.request_id: tuple(r)[1:] for r in orders.order_reconciliation(parse.classify_log(log(spark, *values))).collect()}
    assert found == {
        a: (1, 1, Decimal("50.00"), Decimal("50.00"), "matched"),
        b: (1, 0, Decimal("10.00"), Decimal("0.00"), "no_notification"),
        c: (0, 1, Decimal("0.00"), Decimal("7.00"), "no_request"),
        d: (1, 1, Decimal("5.00"), Decimal("0.00"), "not_charged"),
        e: (2, 1, Decimal("10.00"), Decimal("5.00"), "amount_differs"),
        f: (1, 1, Decimal("0.00"), Decimal("3.00"), "amount_differs"),
        f + " ": (1, 0, Decimal("1.00"), Decimal("0.00"), "no_notification"),
    }


def test_fields_are_profiled_by_how_they_are_written(spark):
    first = '{"serviceName":"A b","x":1,"X":"1","n":null,"o":{"y":1},"l":[1],"t":true,"f":1.50,"big":123456789012345678901234567890,"e":1e400,"x":2}'
    rows = profile.log_field_profile(log(spark, first, '{"serviceName":"a B","x":"","é ":0}', "[1]", "{bad", None, '{"serviceName":null}', "{}", '{"q":1}')).collect()
    found = {(r.service, r.field): (r.json_type, r.record_count) for r in rows if (r.service, r.field) != ("a b", "x")}
    ones = {"X": "string", "n": "null", "o": "object", "l": "array", "t": "boolean", "f": "number", "big": "number", "e": "number", "é ": "number"}
    assert found == {("a b", "serviceName"): ("string", 2), (None, "serviceName"): ("null", 1), (None, "q"): ("number", 1)} | {("a b", k): (v, 1) for k, v in ones.items()}
    assert sorted((r.json_type, r.record_count, r.first_arrival.minute) for r in rows if r.field == "x") == [("number", 1, 0), ("string", 1, 1)]


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_profile_equals_a_plain_count(spark, request, table):
    messages = inputs.log(spark, request.getfixturevalue(table))
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    want = defaultdict(list)
    for r in messages.collect():
        try:
            body = json.loads(r.value or "")
        except ValueError:
            continue
        if isinstance(body, dict):
            service = body.get("serviceName")
            for field, value in body.items():
                want[service and service.lower(), field, kinds.get(type(value), "number")].append(r.kafka_ts)
    found = profile.log_field_profile(messages).collect()
    assert canon_rows(found) == canon_rows([(*k, len(v), min(v), max(v)) for k, v in want.items()])


@pytest.mark.parametrize("span", [1_000_000, 3])
def test_coverage_finds_the_gaps(spark, span):
    rows = [("t", p, o, DAY + dt.timedelta(minutes=m), None) for p, o, m in [(0, 5, 9), (0, 6, 1), (0, 7, 2), (0, 7, 8), (0, 8, 3), (0, 10, 4), (1, 5, 5), (0, 11, 6)]]
    found = profile.log_offset_coverage(spark.createDataFrame([*rows, ("T", 0, 9, DAY, "x")], LOG_SCHEMA), span).collect()
    assert sorted((*r[:5], r[5].minute, r[6].minute) for r in found) == [("T", 0, 9, 9, 1, 0, 0), ("t", 0, 5, 8, 4, 1, 9), ("t", 0, 10, 11, 2, 4, 6), ("t", 1, 5, 5, 1, 5, 5)]
