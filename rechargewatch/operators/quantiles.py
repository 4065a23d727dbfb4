"""Exact and approximate latency distribution and cardinality reports.

The exact lower median uses ``percentile_disc``, whose aggregation buffer is
a map from distinct value to count: partial buffers merge map-side, so memory
grows with the number of distinct latencies (whole seconds) rather than with
rows, and no day's rows are gathered into one task.  The approximate reports
use sketches (Greenwald-Khanna quantiles, HyperLogLog++) with fixed-size
buffers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargewatch.operators.reports import province_top10

# Accuracy parameter of percentile_approx: rank error about 1/accuracy of n.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of approx_count_distinct.
DISTINCT_RSD = 0.01


def latency_median_by_day(facts: DataFrame) -> DataFrame:
    """Orders and the lower median latency (position ceil(n/2)) per day."""
    return facts.groupBy("day").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY latency_ms)")
        .cast("long")
        .alias("median_latency_ms"),
    )


def approx_latency_quantiles_by_day(
    facts: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Exact order count and approximate p50 / p90 / p99 latency per day."""
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        facts.groupBy("day")
        .agg(F.count(F.lit(1)).alias("order_count"), q.alias("q"))
        .select(
            "day",
            "order_count",
            F.get("q", 0).cast("long").alias("p50_ms"),
            F.get("q", 1).cast("long").alias("p90_ms"),
            F.get("q", 2).cast("long").alias("p99_ms"),
        )
    )


def approx_distinct_request_ids_by_day(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact notifications and estimated distinct request ids per day."""
    return facts.groupBy("day").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.approx_count_distinct("request_id", rsd).alias("distinct_request_ids_estimate"),
    )


def approx_top_provinces(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest provinces by orders with their order counts.

    Province cardinality is bounded by the dimension, so the per-province
    counts come from a partial hash aggregate whose shuffle carries one row
    per province per task; the counts are therefore exact, well inside the
    error the dashboard tolerates, at the cost of a sketch.
    """
    volume = enriched.groupBy("province").agg(
        F.count_if(F.col("is_success")).alias("success_count"),
        F.count(F.lit(1)).alias("order_count"),
    )
    return province_top10(volume, k).select(
        "province", F.col("order_count").alias("est_order_count")
    )
