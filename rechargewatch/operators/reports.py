"""The recharge reports.

Every report is a keyed aggregation over fact rows, so Spark computes it with
a partial (map-side) and a final hash aggregate and shuffles at most one row
per key per task.  Measures are additive (counts and exact decimal sums):
splitting the input any way and adding the per-part results gives the same
totals, which is what lets streaming jobs store per-batch partials.  Rates and
rankings are derived last, from totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rechargewatch.functions.parsing import TOTAL_MONEY
from rechargewatch.functions.rates import one_decimal_ratio


def _count() -> Column:
    return F.count(F.lit(1))


def _successes() -> Column:
    return F.count_if(F.col("is_success"))


def _failures() -> Column:
    return F.count_if(~F.col("is_success"))


def _money(col: str) -> Column:
    return F.sum(col).cast(TOTAL_MONEY)


def daily_kpis(facts: DataFrame) -> DataFrame:
    """Orders, successful amount, successes and summed latency per request day."""
    return facts.groupBy("day").agg(
        _count().alias("order_count"),
        _money("amount").alias("amount"),
        _successes().alias("success_count"),
        F.sum("latency_ms").cast("long").alias("latency_ms"),
    )


def minute_trend(facts: DataFrame) -> DataFrame:
    """Successful and total notifications per minute of request time."""
    return facts.groupBy("minute").agg(
        _successes().alias("success_count"), _count().alias("order_count")
    )


def hourly_province_failures(enriched: DataFrame) -> DataFrame:
    """Failures per (hour, province name); zero-failure groups are kept."""
    return enriched.groupBy("hour", "province").agg(_failures().alias("failure_count"))


def province_volume(enriched: DataFrame) -> DataFrame:
    """Successes and orders per province name."""
    return enriched.groupBy("province").agg(
        _successes().alias("success_count"), _count().alias("order_count")
    )


def hourly_revenue(facts: DataFrame) -> DataFrame:
    """Successes and successful amount per hour of request time."""
    return facts.groupBy("hour").agg(
        _successes().alias("success_count"), _money("amount").alias("amount")
    )


def request_failure_counts(enriched_requests: DataFrame) -> DataFrame:
    """Failed and total requests per province name (additive partials)."""
    return enriched_requests.groupBy("province").agg(
        F.sum("failure_count").cast("long").alias("failure_count"),
        _count().alias("request_count"),
    )


def request_failure_rate(counts: DataFrame) -> DataFrame:
    """Failures per province and failures / requests as one-decimal text."""
    return counts.select(
        "province",
        "failure_count",
        one_decimal_ratio(F.col("failure_count"), F.col("request_count")).alias("failure_rate"),
    )


def province_success_rate(volume: DataFrame) -> DataFrame:
    """Every province's orders, successes and success rate as one-decimal text."""
    return volume.select(
        "province",
        "order_count",
        "success_count",
        one_decimal_ratio(F.col("success_count"), F.col("order_count")).alias("success_rate"),
    )


def province_top10(volume: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` provinces with most orders, ties by name, with success rate.

    ``orderBy(...).limit(k)`` plans as a distributed top-k
    (``TakeOrderedAndProject``): each task keeps its best ``k`` rows.
    """
    top = volume.orderBy(F.desc("order_count"), F.asc("province")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("order_count"), F.asc("province")))
    return top.select(
        rank.cast("int").alias("rank"),
        "province",
        "order_count",
        "success_count",
        one_decimal_ratio(F.col("success_count"), F.col("order_count")).alias("success_rate"),
    )


def daily_success_rate(kpis: DataFrame) -> DataFrame:
    """Per day: orders, successes and success / orders as a fraction."""
    return kpis.select(
        "day",
        "order_count",
        "success_count",
        (F.col("success_count") / F.col("order_count")).cast("double").alias("success_rate"),
    )


def reconcile_reports(
    kpis: DataFrame,
    minutes: DataFrame,
    volume: DataFrame,
    revenue: DataFrame,
    failures: DataFrame,
) -> DataFrame:
    """Cross-checks between reports; every row matches when they agree.

    The report columns are stacked into one long ``(measure, value)`` frame
    and totalled in a single global aggregate, then turned into one row per
    check.
    """
    dec = TOTAL_MONEY
    sources = [
        ("d_orders", kpis, "order_count"),
        ("d_succ", kpis, "success_count"),
        ("d_amount", kpis, "amount"),
        ("m_orders", minutes, "order_count"),
        ("m_succ", minutes, "success_count"),
        ("p_orders", volume, "order_count"),
        ("p_succ", volume, "success_count"),
        ("h_amount", revenue, "amount"),
        ("f_fail", failures, "failure_count"),
    ]
    stacked = None
    for measure, df, col in sources:
        part = df.select(F.lit(measure).alias("measure"), F.col(col).cast(dec).alias("v"))
        stacked = part if stacked is None else stacked.unionByName(part)
    totals = stacked.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("v"))), F.lit(0))
            .cast(dec)
            .alias(m)
            for m, _, _ in sources
        ]
    )
    checks = [
        ("orders_daily_vs_minute", F.col("d_orders"), F.col("m_orders")),
        ("orders_daily_vs_province", F.col("d_orders"), F.col("p_orders")),
        ("successes_daily_vs_minute", F.col("d_succ"), F.col("m_succ")),
        ("successes_daily_vs_province", F.col("d_succ"), F.col("p_succ")),
        ("amount_daily_vs_hourly", F.col("d_amount"), F.col("h_amount")),
        (
            "failures_vs_orders_minus_successes",
            F.col("f_fail"),
            (F.col("d_orders") - F.col("d_succ")).cast(dec),
        ),
    ]
    rows = [
        F.struct(F.lit(name).alias("check"), left.alias("left"), right.alias("right"))
        for name, left, right in checks
    ]
    out = totals.select(F.explode(F.array(*rows)).alias("c")).select("c.*")
    return out.withColumn("matches", F.col("left") == F.col("right"))
