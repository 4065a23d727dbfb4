"""Fact rows derived from valid notifications and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargewatch.functions.parsing import MONEY, epoch_millis
from rechargewatch.operators.parse import NOTIFICATION, REQUEST, first_chars, valid_of_kind

FACT_COLUMNS = [
    "request_id",
    "day",
    "hour",
    "minute",
    "province_code",
    "is_success",
    "amount",
    "latency_ms",
]


def notifications(records: DataFrame) -> DataFrame:
    """Valid notifications with their time buckets and measures.

    Besides the fact columns it keeps ``result_code``, ``kafka_ts`` and
    ``notify_ts`` for quality reports.  ``amount`` is the fee of a success
    and 0.00 otherwise; ``latency_ms`` is notification time minus request
    time at whole seconds, so it may be negative.
    """
    valid = valid_of_kind(records, NOTIFICATION)
    return valid.select(
        "request_id",
        first_chars("request_id", 8).alias("day"),
        first_chars("request_id", 10).alias("hour"),
        first_chars("request_id", 12).alias("minute"),
        "province_code",
        "is_success",
        F.when(F.col("is_success"), F.col("charge_fee"))
        .otherwise(F.lit(0).cast(MONEY))
        .alias("amount"),
        (epoch_millis(F.col("notify_ts")) - epoch_millis(F.col("request_ts"))).alias("latency_ms"),
        "result_code",
        "kafka_ts",
        "notify_ts",
    )


def notification_facts(records: DataFrame) -> DataFrame:
    """One fact row per valid notification (the columns of ``FACT_COLUMNS``)."""
    return notifications(records).select(*FACT_COLUMNS)


def request_details(records: DataFrame) -> DataFrame:
    """The ten-column detail record of each valid recharge request."""
    valid = valid_of_kind(records, REQUEST)
    success = F.col("is_success").cast("int")
    return valid.select(
        "request_id",
        "province_code",
        "start_req_time",
        "end_req_time",
        "result_code",
        success.alias("success_count"),
        (F.lit(1) - success).alias("failure_count"),
        "should_fee",
        first_chars("request_id", 10).alias("hour"),
        first_chars("request_id", 12).alias("minute"),
    )
