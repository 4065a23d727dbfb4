"""The key-value counter layout of the daily and minute totals.

Daily totals live under the key ``yyyyMMdd`` with fields ``count`` (orders),
``countMonry`` (amount; the field name is spelled so), ``successCount`` and
``countTime`` (summed latency).  Minute successes live under the key
``yyyyMMdd:`` (note the colon) with the 12-character minute as field.
Values are absolute totals, so rewriting them is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargewatch.functions.parsing import TOTAL_MONEY

# Counter field names of the daily hash, in the order they are listed.
DAILY_FIELDS = {
    "count": "order_count",
    "countMonry": "amount",
    "successCount": "success_count",
    "countTime": "latency_ms",
}


def daily_counters(kpis: DataFrame) -> DataFrame:
    """``key, field, value`` rows of the daily hash from daily totals."""
    wide = kpis.select(
        F.col("day").alias("key"),
        *[F.col(col).cast(TOTAL_MONEY).alias(field) for field, col in DAILY_FIELDS.items()],
    )
    return wide.unpivot("key", list(DAILY_FIELDS), "field", "value")


def kpis_from_daily_counters(counters: DataFrame) -> DataFrame:
    """Daily totals back from the long counter rows (one row per day)."""
    pick = {
        col: F.max(F.when(F.col("field") == field, F.col("value")))
        for field, col in DAILY_FIELDS.items()
    }
    return counters.groupBy(F.col("key").alias("day")).agg(
        pick["order_count"].cast("long").alias("order_count"),
        pick["amount"].cast(TOTAL_MONEY).alias("amount"),
        pick["success_count"].cast("long").alias("success_count"),
        pick["latency_ms"].cast("long").alias("latency_ms"),
    )


def minute_counters(minutes: DataFrame) -> DataFrame:
    """``key, field, value`` rows of the per-day minute hashes."""
    return minutes.select(
        F.concat(F.substring("minute", 1, 8), F.lit(":")).alias("key"),
        F.col("minute").alias("field"),
        F.col("success_count").cast("long").alias("value"),
    )
