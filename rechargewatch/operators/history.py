"""All reports of a long stretch of the log from one small summary.

Every report adds up counts and amounts by minute, or by hour and province.
``digest`` counts the log once at both grains; what it holds grows with minutes,
hours, provinces and rejects, not with messages.  The reports are sums over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargewatch.functions.parsing import MONEY, TOTAL_MONEY, epoch_millis
from rechargewatch.operators.parse import NOTIFICATION, REQUEST, first_chars


REJECT_COLUMNS = ["kafka_partition", "kafka_offset", "reason", "value"]


def digest(records: DataFrame) -> DataFrame:
    """What the reports and the quarantine need of a log, from one pass over it.

    Valid notifications are counted by ``minute`` and again by ``hour`` and province
    code: the two together have far fewer rows than minutes by province.  Valid
    requests are counted by province code alone.  Rejects stay as they are, equal
    ones as one row with their ``record_count``.  ``summary`` and ``rejects`` tell
    the two apart.
    """
    noted, asked = F.col("kind") == NOTIFICATION, F.col("kind") == REQUEST
    usable, rejected = F.col("reason").isNull(), F.col("reason").isNotNull()
    latency = epoch_millis(F.col("notify_ts")) - epoch_millis(F.col("request_ts"))

    def group(minute: Column | None = None, hour: Column | None = None, code: Column | None = None) -> Column:
        keys = {"minute": minute, "hour": hour, "province_code": code}
        return F.struct(*[(F.lit(None) if c is None else c).cast("string").alias(k) for k, c in keys.items()])

    code = F.col("province_code")
    by_minute = group(minute=first_chars("request_id", 12))
    by_hour = group(hour=first_chars("request_id", 10), code=code)
    groups = F.when(rejected, F.array(group())).when(noted, F.array(by_minute, by_hour)).otherwise(F.array(group(code=code)))
    message = F.when(rejected, F.col("value")).alias("value")
    place = [F.when(rejected, F.col(c)).alias(c) for c in ("kafka_partition", "kafka_offset")]
    counted = records.where(rejected | noted | asked).select(
        *place, "reason", message, (usable & noted).alias("noted"), (usable & asked).alias("asked"), "is_success", "charge_fee",
        latency.alias("latency"), F.explode(groups).alias("group"),
    )
    noted, asked = F.col("noted"), F.col("asked")
    return counted.select("*", "group.*").groupBy("minute", "hour", "province_code", *REJECT_COLUMNS).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(noted).alias("order_count"),
        F.count_if(noted & F.col("is_success")).alias("success_count"),
        F.sum(F.when(noted & F.col("is_success"), F.col("charge_fee")).when(noted, F.lit(0).cast(MONEY))).cast(TOTAL_MONEY).alias("amount"),
        F.sum(F.when(noted, F.col("latency"))).cast("long").alias("latency_ms"),
        F.count_if(asked).alias("request_count"),
        F.count_if(asked & ~F.col("is_success")).alias("failure_count"),
    )


def summary(digested: DataFrame) -> DataFrame:
    """The counts of usable messages."""
    return digested.where(F.col("reason").isNull()).drop("record_count", *REJECT_COLUMNS)


def rejects(digested: DataFrame) -> DataFrame:
    """The quarantine rows, repeats included."""
    copies = F.explode(F.sequence(F.lit(1), F.col("record_count")))
    return digested.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS, copies.alias("copy")).drop("copy")


def _notes(summed: DataFrame, *keys: Column | str) -> dict[str, Column]:
    return {
        "order_count": F.sum("order_count").cast("long").alias("order_count"),
        "success_count": F.sum("success_count").cast("long").alias("success_count"),
        "failure_count": F.sum(F.col("order_count") - F.col("success_count")).cast("long").alias("failure_count"),
        "amount": F.sum("amount").cast(TOTAL_MONEY).alias("amount"),
        "latency_ms": F.sum("latency_ms").cast("long").alias("latency_ms"),
    }


def _grouped(summed: DataFrame, grain: str, keys: list[Column | str], measures: list[str]) -> DataFrame:
    """Sums over the rows of one grain, ``minute`` or ``hour`` (and province)."""
    sums = _notes(summed)
    return summed.where(F.col(grain).isNotNull()).groupBy(*keys).agg(*[sums[m] for m in measures])


def daily_kpis(summed: DataFrame) -> DataFrame:
    return _grouped(summed, "minute", [first_chars("minute", 8).alias("day")], ["order_count", "amount", "success_count", "latency_ms"])


def minute_trend(summed: DataFrame) -> DataFrame:
    return _grouped(summed, "minute", ["minute"], ["success_count", "order_count"])


def hourly_revenue(summed: DataFrame) -> DataFrame:
    return _grouped(summed, "minute", [first_chars("minute", 10).alias("hour")], ["success_count", "amount"])


def hourly_province_failures(named: DataFrame) -> DataFrame:
    return _grouped(named, "hour", ["hour", "province"], ["failure_count"])


def province_volume(named: DataFrame) -> DataFrame:
    return _grouped(named, "hour", ["province"], ["success_count", "order_count"])


def request_failure_counts(named: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast("long").alias(c) for c in ("failure_count", "request_count")]
    return named.where(F.col("minute").isNull() & F.col("hour").isNull()).groupBy("province").agg(*sums)
