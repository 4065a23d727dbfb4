"""Further reports over notification and request facts: province and time
profiles, data-quality listings and request/notification matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rechargewatch.functions.parsing import TOTAL_MONEY, compact_time, epoch_millis, utc_date
from rechargewatch.operators.parse import NOTIFICATION, REQUEST, first_chars

HOUR_MS = 3_600_000


def hourly_failure_rate_by_province(enriched: DataFrame) -> DataFrame:
    """Per (hour, province): orders, failures and failures / orders."""
    agg = enriched.groupBy("hour", "province").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(~F.col("is_success")).alias("failure_count"),
    )
    return agg.withColumn(
        "failure_rate", (F.col("failure_count") / F.col("order_count")).cast("double")
    )


def province_revenue(enriched: DataFrame) -> DataFrame:
    """Successes and successful amount per province name."""
    return enriched.groupBy("province").agg(
        F.count_if(F.col("is_success")).alias("success_count"),
        F.sum("amount").cast(TOTAL_MONEY).alias("amount"),
    )


def province_daily_volume(enriched: DataFrame) -> DataFrame:
    """Successes and orders per (request day, province name)."""
    return enriched.groupBy("day", "province").agg(
        F.count_if(F.col("is_success")).alias("success_count"),
        F.count(F.lit(1)).alias("order_count"),
    )


def peak_minute_per_day(minutes: DataFrame) -> DataFrame:
    """Each day's minute with most successes, ties going to the earliest.

    ``min_by`` over ``(-successes, minute)`` keeps this a hash aggregate with
    map-side partial results instead of a per-day sort.
    """
    day = first_chars("minute", 8)
    best = F.min_by(
        F.struct("minute", "success_count", "order_count"),
        F.struct((-F.col("success_count")).alias("k1"), F.col("minute").alias("k2")),
    )
    return (
        minutes.groupBy(day.alias("day"))
        .agg(best.alias("p"))
        .select(
            "day",
            F.col("p.minute").alias("peak_minute"),
            F.col("p.success_count").alias("success_count"),
            F.col("p.order_count").alias("order_count"),
        )
    )


def daily_top_provinces(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` provinces with most orders (ties by name).

    The per-day groups are tiny (one row per province) after aggregation; the
    rank filter lets Spark apply a group limit before the window.
    """
    counts = enriched.groupBy("day", "province").agg(F.count(F.lit(1)).alias("order_count"))
    w = Window.partitionBy("day").orderBy(F.desc("order_count"), F.asc("province"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "province", "order_count")


def hour_of_day_profile(facts: DataFrame) -> DataFrame:
    """Orders, successes and amount per hour of day over all days."""
    return facts.groupBy(F.substring("request_id", 9, 2).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("is_success")).alias("success_count"),
        F.sum("amount").cast(TOTAL_MONEY).alias("amount"),
    )


def failure_code_breakdown(notes: DataFrame) -> DataFrame:
    """Failed notifications per (day, result code as sent)."""
    return (
        notes.where(~F.col("is_success"))
        .groupBy("day", "result_code")
        .agg(F.count(F.lit(1)).alias("failure_count"))
    )


def latency_stats_by_province(enriched: DataFrame) -> DataFrame:
    """Orders and min / max / mean latency per province name."""
    return enriched.groupBy("province").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("latency_ms").alias("min_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        (F.sum("latency_ms") / F.count(F.lit(1))).cast("double").alias("avg_latency_ms"),
    )


def negative_latency_records(facts: DataFrame) -> DataFrame:
    """Notifications stamped before their request: a clock or data fault."""
    return facts.where(F.col("latency_ms") < 0).select("request_id", "province_code", "latency_ms")


def duplicate_request_ids(facts: DataFrame) -> DataFrame:
    """Request ids carried by more than one valid notification."""
    return (
        facts.groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def unnotified_requests(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Valid requests whose id no valid notification carries (repeats kept)."""
    # Plain ids: Spark can split an id that many notifications carry, which it
    # cannot do above an aggregate.
    return requests.join(facts.select("request_id"), "request_id", "left_anti").select(
        "request_id", "province_code", "hour", "should_fee"
    )


def requests_by_code_and_outcome(records: DataFrame) -> DataFrame:
    """``province_code``, ``request_count``, ``notified_count`` and
    ``success_notified_count`` of valid requests.

    Records are first counted per id, kind and code, so an id that a large
    part of the log carries is a few rows by the time requests meet the
    notifications of their id.
    """
    is_request = F.col("kind") == REQUEST
    usable = records.where(F.col("reason").isNull() & F.col("kind").isin(REQUEST, NOTIFICATION))
    counted = usable.groupBy("request_id", is_request.alias("is_request"), F.when(is_request, F.col("province_code")).alias("province_code")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("is_success") & ~is_request).alias("success")
    )
    own = Window.partitionBy("request_id")
    matched = counted.withColumns({"notified": F.max(~F.col("is_request")).over(own), "any_success": F.max("success").over(own)}).where("is_request")
    return matched.groupBy("province_code").agg(
        F.sum("n").alias("request_count"),
        F.sum(F.when(F.col("notified"), F.col("n")).otherwise(0)).alias("notified_count"),
        F.sum(F.when(F.col("any_success"), F.col("n")).otherwise(0)).alias("success_notified_count"),
    )


def request_notify_funnel(enriched_codes: DataFrame) -> DataFrame:
    """Per province: requests, requests notified, requests notified successfully."""
    return enriched_codes.groupBy("province").agg(*[F.sum(c).alias(c) for c in ("request_count", "notified_count", "success_notified_count")])


def request_amount_by_province_day(enriched_requests: DataFrame) -> DataFrame:
    """Requests and requested value per (request day, province name)."""
    return enriched_requests.groupBy(first_chars("request_id", 8).alias("day"), "province").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.sum("should_fee").cast(TOTAL_MONEY).alias("should_fee_total"),
    )


def arrival_lag_by_day(notes: DataFrame) -> DataFrame:
    """Arrival on the topic minus notification time, per request day."""
    lag = epoch_millis(F.col("kafka_ts")) - epoch_millis(F.col("notify_ts"))
    return (
        notes.withColumn("lag_ms", lag)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_if(F.col("lag_ms") > HOUR_MS).alias("late_count"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.min("lag_ms").alias("min_lag_ms"),
        )
    )


def service_mix_by_day(records: DataFrame) -> DataFrame:
    """Messages per (UTC arrival day, lower-cased service) for JSON objects."""
    objects = records.where(F.col("is_object"))
    return objects.groupBy(
        utc_date(F.col("kafka_ts")).alias("arrival_day"),
        F.lower(F.col("service_name")).alias("service"),
    ).agg(F.count(F.lit(1)).alias("record_count"))


def cumulative_daily_kpis(kpis: DataFrame) -> DataFrame:
    """Running totals of orders, successes and amount in day order.

    The input has one row per day, so the single ordered window spans a few
    hundred rows per year of data.
    """
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return kpis.select(
        "day",
        "order_count",
        F.sum("order_count").over(w).alias("cumulative_order_count"),
        F.sum("success_count").over(w).alias("cumulative_success_count"),
        F.sum("amount").over(w).cast(TOTAL_MONEY).alias("cumulative_amount"),
    )


def day_over_day_orders(daily_volume: DataFrame) -> DataFrame:
    """Orders per (day, province) against the previous calendar day.

    The previous row of the province counts only if it is the day before, so a
    gap in the data gives 0 rather than the last day present.
    """
    before = Window.partitionBy("province").orderBy("day")
    adjacent = F.date_add(F.to_date(F.lag("day").over(before), "yyyyMMdd"), 1) == F.to_date("day", "yyyyMMdd")
    prev_count = F.when(adjacent, F.lag("order_count").over(before)).otherwise(0).cast("long")
    found = daily_volume.select("day", "province", "order_count", prev_count.alias("prev_day_order_count"))
    return found.withColumn("change", F.col("order_count") - F.col("prev_day_order_count"))


def hourly_success_rate(facts: DataFrame) -> DataFrame:
    """Per hour of request time: orders, successes and successes / orders."""
    agg = facts.groupBy("hour").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("is_success")).alias("success_count"),
    )
    return agg.withColumn(
        "success_rate", (F.col("success_count") / F.col("order_count")).cast("double")
    )


def province_hour_of_day_profile(enriched: DataFrame) -> DataFrame:
    """Orders and successes per (province, hour of day) over all days."""
    return enriched.groupBy("province", F.substring("request_id", 9, 2).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("is_success")).alias("success_count"),
    )


def rejects_by_arrival_day(records: DataFrame) -> DataFrame:
    """Quarantined records per (UTC arrival day, reason), to watch input quality."""
    return (
        records.where(F.col("reason").isNotNull())
        .groupBy(utc_date(F.col("kafka_ts")).alias("arrival_day"), "reason")
        .agg(F.count(F.lit(1)).alias("record_count"))
    )


def precise_millis(text: Column) -> Column:
    """Milliseconds since the epoch from the first 17 characters of ``text``
    (``yyyyMMddHHmmssSSS``, UTC); null if they are no real time."""
    whole = epoch_millis(compact_time(text, 14)) + F.substring(text, 15, 3).try_cast("int")
    return F.when(text.rlike("^[0-9]{17}"), whole)


def request_duration_by_province(enriched_requests: DataFrame) -> DataFrame:
    """Per (request day, province): requests, those with a usable start and end
    time, and the shortest, longest and mean time between the two."""
    duration = precise_millis(F.col("end_req_time")) - precise_millis(F.col("start_req_time"))
    timed = enriched_requests.select(first_chars("request_id", 8).alias("day"), "province", duration.alias("ms"))
    return timed.groupBy("day", "province").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count("ms").alias("timed_count"),
        F.min("ms").alias("min_duration_ms"),
        F.max("ms").alias("max_duration_ms"),
        (F.sum("ms") / F.count("ms")).cast("double").alias("avg_duration_ms"),
    )


def province_failure_alerts(failure_rates: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Hours of ``hourly_failure_rate_by_province`` with far more failures than
    the province's usual rate explains.

    An hour raises an alert if its failures, less one half, exceed the expected
    number by ``threshold`` standard deviations of a binomial count.
    """
    own = Window.partitionBy("province")
    usual = F.sum("failure_count").over(own) / F.sum("order_count").over(own)
    rated = failure_rates.select("hour", "province", "order_count", "failure_count", usual.cast("double").alias("p"))
    expected = F.col("order_count") * F.col("p")
    spread = F.sqrt(expected * (1 - F.col("p")))
    over = F.when(spread > 0, (F.col("failure_count") - 0.5 - expected) / spread >= threshold)
    return rated.select("hour", "province", "order_count", "failure_count", expected.alias("expected_failures"), F.coalesce(over, F.lit(False)).alias("is_alert"))
