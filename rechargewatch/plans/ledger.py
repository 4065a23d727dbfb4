"""The daily closing ledger: published totals that never change unnoticed.

At the end of an arrival day, one run books what arrived on it: the day's own
notifications into its closing entry, those of earlier days as corrections dated
with the arrival day.  What a run books is a partition of its own, so it reads one
day of the log, repeating it books nothing twice, and no run touches an entry whose
booking date has passed.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargewatch.functions.parsing import utc_date
from rechargewatch.operators import facts, parse, reports
from rechargewatch.plans import inputs
from rechargewatch.plans.jobs import arrival_days
from rechargewatch.plans.workspace import work_dir
from rechargewatch.sinks.tables import read_if_present, sum_partials

MEASURES = {"order_count": "long", "amount": "decimal(38,2)", "success_count": "long", "latency_ms": "long"}
BOOKED = "day string, booked_on string, " + ", ".join(f"{name} {kind}" for name, kind in MEASURES.items()) + ", arrived string"


def day_entries(log: DataFrame) -> DataFrame:
    """``day, booked_on`` and the daily totals of what ``log`` adds to each entry.

    A notification that arrived before its own day, a clock fault, waits for that
    day's closing entry.
    """
    notes = facts.notifications(parse.classify_log(log))
    arrived = F.date_format(utc_date(F.col("kafka_ts")), "yyyyMMdd")
    # Both dates in one key, so that the daily report gives the totals.
    totals = reports.daily_kpis(notes.withColumn("day", F.concat("day", F.greatest("day", arrived))))
    return totals.withColumns({"booked_on": F.substring("day", 9, 8), "day": F.substring("day", 1, 8)})


def book_day(spark: SparkSession, log: DataFrame, arrival_day: dt.date, path: str) -> bool:
    """Book what arrived on ``arrival_day``; False if that was done before."""
    date = arrival_day.strftime("%Y%m%d")
    booked = read_if_present(spark, path, BOOKED)
    if booked is not None and not booked.where(F.col("arrived") == date).isEmpty():
        return False
    # A range on the arrival time itself, so the scan can skip row groups.
    start = dt.datetime.combine(arrival_day, dt.time(), tzinfo=dt.timezone.utc)
    own = log.where((F.col("kafka_ts") >= F.lit(start)) & (F.col("kafka_ts") < F.lit(start + dt.timedelta(days=1))))
    entries = day_entries(own).withColumn("arrived", F.lit(date))
    entries.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrived").parquet(path)
    return True


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """One row per entry: ``day, booked_on, entry`` and its totals."""
    entries = sum_partials(spark.read.schema(BOOKED).parquet(path), ["day", "booked_on"], MEASURES)
    kind = F.when(F.col("day") == F.col("booked_on"), "closing").otherwise("correction")
    return entries.select("day", "booked_on", kind.alias("entry"), *MEASURES)


def daily_closing_ledger(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Book every arrival day of the log, earliest first, and read the ledger."""
    path = path or os.path.join(work_dir(spark, "closing-ledger"), "ledger")
    log = inputs.log(spark, base_dir)
    for day in arrival_days(log):
        book_day(spark, log, day, path)
    return read_ledger(spark, path)
