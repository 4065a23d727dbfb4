"""A hand-written service log and dimension with known report totals.

All records are made up for the tests.  Batch 0 and batch 1 together cover
mixed-case service names, a numeric fee, a late record with negative
latency, a missing result code across midnight, other services and
requests.
"""

from __future__ import annotations

import datetime as dt

DIMENSION_LINES = ["100 Beijing", "200 Guangdong", "210 上海"]

BATCH0 = [
    '{"serviceName":"reChargeNotifyReq","requestId":"2017041209595812301","bussinessRst":"0000","provinceCode":"100","chargefee":"1000","receiveNotifyTime":"20170412100003000"}',
    '{"serviceName":"RECHARGENOTIFYREQ","requestId":"2017041209595990002","bussinessRst":"0000","provinceCode":"100","chargefee":"10.50","receiveNotifyTime":"20170412100000100"}',
    '{"serviceName":"reChargeNotifyReq","requestId":"2017041210010000003","bussinessRst":"9999","provinceCode":"200","chargefee":"5000","receiveNotifyTime":"20170412100110000"}',
    '{"serviceName":"otherReq","requestId":"2017041210020000004"}',
]

BATCH1 = [
    '{"serviceName":"reChargeNotifyReq","requestId":"2017041209593000005","bussinessRst":"0000","provinceCode":"200","chargefee":20.5,"receiveNotifyTime":"20170412095928000"}',
    '{"serviceName":"reChargeNotifyReq","requestId":"2017041223595900006","provinceCode":"100","receiveNotifyTime":"20170413000001000"}',
    '{"serviceName":"reChargeNotifyReq","requestId":"2017041300000000007","bussinessRst":"0000","provinceCode":"210","chargefee":"3000","receiveNotifyTime":"20170413000000000"}',
    '{"serviceName":"sendRechargeReq","requestId":"2017041209000000008","bussinessRst":"0000","provinceCode":"100","shouldfee":"1000","startReqTime":"20170412090000000","endReqTime":"20170412090000250"}',
    '{"serviceName":"sendRechargeReq","requestId":"2017041209010000009","bussinessRst":"0000","provinceCode":"100","shouldfee":"2000"}',
    '{"serviceName":"sendRechargeReq","requestId":"2017041209020000010","bussinessRst":"0000","provinceCode":"100","shouldfee":"3000"}',
    '{"serviceName":"sendRechargeReq","requestId":"2017041209030000011","bussinessRst":"1001","provinceCode":"100","shouldfee":"5000"}',
    '{"serviceName":"sendRechargeReq","requestId":"2017041209040000012","bussinessRst":"0000","provinceCode":"200","shouldfee":"1000"}',
]

TOPIC = "recharge-events"


def log_rows(values, partition=0, first_offset=0):
    base = dt.datetime(2017, 4, 12, 12, 0, 0)
    return [
        (TOPIC, partition, first_offset + i, base + dt.timedelta(seconds=i), v)
        for i, v in enumerate(values)
    ]


def log_frame(spark, values, partition=0, first_offset=0):
    from rechargewatch.sources.log import LOG_SCHEMA

    return spark.createDataFrame(log_rows(values, partition, first_offset), LOG_SCHEMA)


def dimension_frame(spark, lines=DIMENSION_LINES):
    return spark.createDataFrame(
        [(i + 1, line) for i, line in enumerate(lines)], "line_no bigint, line string"
    )
