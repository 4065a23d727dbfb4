"""Next-day hourly order forecast per province, for capacity planning.

The forecast for hour-of-day ``h`` of the day after the last request day is the
mean order count at hour ``h`` over all days from the first request day to the
last, an absent hour counting as zero.  Orders dated after the day they arrived
are clock faults and left out, as one of them could stretch the history by years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rechargewatch.functions.parsing import utc_date


def hourly_orders_forecast(enriched: DataFrame) -> DataFrame:
    """``forecast_day, hour_of_day, province, forecast_orders, history_days``.

    ``enriched``: notifications with ``kafka_ts`` and ``province``.
    """
    date = F.to_date(F.col("day"), "yyyyMMdd")
    totals = enriched.where(date <= utc_date(F.col("kafka_ts"))).groupBy(F.substring("request_id", 9, 2).alias("hour_of_day"), "province").agg(
        F.count(F.lit(1)).alias("orders"), F.min(date).alias("first"), F.max(date).alias("last")
    )
    # One row for each hour of day and province by now.
    everything = Window.partitionBy()
    last, first = F.max("last").over(everything), F.min("first").over(everything)
    spanned = totals.select("hour_of_day", "province", "orders", last.alias("last"), (F.datediff(last, first) + 1).alias("history_days"))
    return spanned.select(
        F.date_format(F.date_add("last", 1), "yyyyMMdd").alias("forecast_day"),
        "hour_of_day",
        "province",
        (F.col("orders") / F.col("history_days")).cast("double").alias("forecast_orders"),
        "history_days",
    )
