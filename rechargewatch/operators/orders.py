"""Recharge orders: requests and notifications that share a request id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargewatch.functions.parsing import MONEY, TOTAL_MONEY
from rechargewatch.operators.parse import NOTIFICATION, REQUEST


def distinct_messages(records: DataFrame) -> DataFrame:
    """Valid requests and notifications, each message once however often it was
    sent or delivered: ``kind, request_id, is_success, amount``.

    Messages with the same text are one.  They are told apart by a 256-bit digest,
    so that long bodies need not be shuffled, and copies are dropped before the
    shuffle where they stand in one task.
    """
    usable = records.where(F.col("reason").isNull() & F.col("kind").isin(REQUEST, NOTIFICATION))
    charged = F.when(F.col("kind") == REQUEST, F.col("should_fee")).when(F.col("is_success"), F.col("charge_fee")).otherwise(F.lit(0).cast(MONEY))
    digest = F.unhex(F.sha2("value", 256)).alias("digest")
    # All else follows from the text, so any copy's values will do.
    firsts = [F.first(c).alias(c) for c in ("kind", "request_id", "province_code", "is_success", "amount")]
    return usable.select(digest, "kind", "request_id", "province_code", "is_success", charged.alias("amount")).groupBy("digest").agg(*firsts).drop("digest")


def order_reconciliation(records: DataFrame) -> DataFrame:
    """One row per request id: its distinct requests and notifications, the two
    amounts and the first fault found.

    Both sides are summed in one aggregate, without a join: an id that a large
    part of the log carries is one partial row for each task.
    """
    is_request = F.col("kind") == REQUEST

    def money(of: bool):
        return F.sum(F.when(is_request == of, F.col("amount")).otherwise(F.lit(0).cast(MONEY))).cast(TOTAL_MONEY)

    orders = distinct_messages(records).groupBy("request_id").agg(
        F.count_if(is_request).alias("request_count"),
        F.count_if(~is_request).alias("notification_count"),
        money(True).alias("requested_amount"),
        money(False).alias("charged_amount"),
        F.count_if(~is_request & F.col("is_success")).alias("charges"),
    )
    status = (
        F.when(F.col("request_count") == 0, "no_request")
        .when(F.col("notification_count") == 0, "no_notification")
        .when(F.col("charges") == 0, "not_charged")
        .when(F.col("requested_amount") != F.col("charged_amount"), "amount_differs")
        .otherwise("matched")
    )
    return orders.withColumn("status", status).drop("charges")
