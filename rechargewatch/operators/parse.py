"""Parsing and validation of service-log messages.

``classify_log`` is the single normalisation step every job starts from: one
row per message with the typed body fields, the record kind and, for an
unusable record, the first reason it fails.  Reports take the valid
notifications or requests from it; the quarantine takes the rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargewatch.functions.parsing import (
    BODY_FIELDS,
    NOTIFY_SERVICE,
    REQUEST_SERVICE,
    SUCCESS_CODE,
    compact_time,
    field_text,
    is_json_object,
    money_from_text,
    parse_body,
)

NOTIFICATION = "notification"
REQUEST = "request"
OTHER = "other"
MALFORMED = "malformed"

# Reject reasons, in the order they are tested.
REJECT_REASONS = ["malformed_json", "bad_request_id", "bad_notify_time", "bad_amount"]

POSITION_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "kafka_ts"]


def classify_log(log: DataFrame) -> DataFrame:
    """Parse every message and classify it.

    Output columns: the position columns and ``value``; the body fields as
    text (``service_name``, ``request_id``, ``result_code``, ``province_code``,
    ``notify_time``, ``start_req_time``, ``end_req_time``); ``charge_fee`` and
    ``should_fee`` as ``decimal(18,2)``; ``is_object``; ``kind`` (notification,
    request, other or malformed); ``is_success``; ``request_ts`` and
    ``notify_ts``; and ``reason``, null for a usable record.
    """
    # The fields are produced by a one-element explode: filters on the derived
    # columns cannot be pushed below a generator, so each body is parsed once
    # instead of once per predicate and once per projection.  Reading them inside
    # ``transform`` keeps them out of the code that Spark generates for the whole
    # plan, which would otherwise get too long for the JVM to compile.
    def read(body: Column) -> Column:
        fields = [field_text(F.col("value"), body, name).alias(alias) for name, alias in BODY_FIELDS.items()]
        return F.struct(is_json_object(F.col("value"), body).alias("is_object"), *fields)

    parsed = F.explode(F.transform(F.array(parse_body(F.col("value"))), read))
    typed = log.select(*POSITION_COLUMNS, "value", parsed.alias("read")).select(*POSITION_COLUMNS, "value", "read.*")

    service = F.lower(F.col("service_name"))
    kind = (
        F.when(~F.col("is_object"), F.lit(MALFORMED))
        .when(service == NOTIFY_SERVICE, F.lit(NOTIFICATION))
        .when(service == REQUEST_SERVICE, F.lit(REQUEST))
        .otherwise(F.lit(OTHER))
    )
    out = typed.select(
        *POSITION_COLUMNS,
        "value",
        "is_object",
        kind.alias("kind"),
        "service_name",
        "request_id",
        "result_code",
        "province_code",
        "notify_time",
        "start_req_time",
        "end_req_time",
        money_from_text(F.col("charge_fee_text")).alias("charge_fee"),
        money_from_text(F.col("should_fee_text")).alias("should_fee"),
        F.coalesce(F.col("result_code") == F.lit(SUCCESS_CODE), F.lit(False)).alias("is_success"),
    )
    is_notification = F.col("kind") == NOTIFICATION
    is_request = F.col("kind") == REQUEST
    request_ts = (
        F.when(is_notification, compact_time(F.col("request_id"), 14))
        .when(is_request, compact_time(F.col("request_id"), 12))
    )
    notify_ts = F.when(is_notification, compact_time(F.col("notify_time"), 14))
    out = out.withColumns({"request_ts": request_ts, "notify_ts": notify_ts})
    reason = (
        F.when(F.col("kind") == MALFORMED, F.lit("malformed_json"))
        .when((is_notification | is_request) & F.col("request_ts").isNull(), F.lit("bad_request_id"))
        .when(is_notification & F.col("notify_ts").isNull(), F.lit("bad_notify_time"))
        .when(is_notification & F.col("is_success") & F.col("charge_fee").isNull(), F.lit("bad_amount"))
        .when(is_request & F.col("should_fee").isNull(), F.lit("bad_amount"))
    )
    return out.withColumn("reason", reason)


def valid_of_kind(records: DataFrame, kind: str) -> DataFrame:
    """Usable records of one kind (notification or request)."""
    return records.where((F.col("kind") == kind) & F.col("reason").isNull())


def parse_log(log: DataFrame) -> DataFrame:
    """Every message whose body is a JSON object, as typed service-log fields.

    All services are kept; fields are text exactly as sent (numbers as their
    digits) and the two amounts are ``decimal(18,2)`` or null.
    """
    records = classify_log(log).where(F.col("is_object"))
    return records.select(
        "kafka_partition",
        "kafka_offset",
        "service_name",
        "request_id",
        "result_code",
        "province_code",
        "charge_fee",
        "notify_time",
        "should_fee",
        "start_req_time",
        "end_req_time",
    )


def rejected_records(records: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """Quarantine rows: ``kafka_partition, kafka_offset, reason, value``.

    ``kinds`` restricts the quarantine to some record kinds (for example a
    request-only batch job keeps malformed messages and requests).
    """
    rejected = records.where(F.col("reason").isNotNull())
    if kinds is not None:
        rejected = rejected.where(F.col("kind").isin(*kinds))
    return rejected.select("kafka_partition", "kafka_offset", "reason", "value")


def rejected_reason_counts(rejected: DataFrame) -> DataFrame:
    """Rejected rows per reason, repeats counted."""
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("record_count"))


def first_chars(col: str | Column, n: int) -> Column:
    """The first ``n`` characters of a text column."""
    return F.substring(F.col(col) if isinstance(col, str) else col, 1, n)
