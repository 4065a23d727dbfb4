"""Batch reports over a recharge data directory.

Each function takes ``(spark, base_dir)``, reads the input tables of
``base_dir`` and returns the report as a lazy DataFrame.  They compose the
operators: parse and classify the log once, take valid notifications or
requests, attach province names, aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rechargewatch.operators import analytics, counters, dimension, enrich, facts
from rechargewatch.operators import forecast, orders, parse, profile, quantiles, reports
from rechargewatch.plans import inputs
from rechargewatch.plans.workspace import checkpoint_base


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log message parsed and classified."""
    return parse.classify_log(inputs.log(spark, base_dir))


def notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid notifications with their measures and quality columns."""
    return facts.notifications(records(spark, base_dir))


def fact_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fact row per valid notification (the columns of ``FACT_COLUMNS``)."""
    return facts.notification_facts(records(spark, base_dir))


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten-column detail record of each valid recharge request."""
    return facts.request_details(records(spark, base_dir))


def province_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per code with its name; the job fails on a code with two names."""
    return dimension.province_dimension(inputs.province_lines(spark, base_dir))


def enriched_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notification facts with the province name attached."""
    return enrich.attach_province(fact_rows(spark, base_dir), province_dim(spark, base_dir))


def enriched_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request details with the province name attached."""
    return enrich.attach_province(requests(spark, base_dir), province_dim(spark, base_dir))


# Parsing and validation


def parse_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message whose body is a JSON object, as typed service-log fields."""
    return parse.parse_log(inputs.log(spark, base_dir))


def rejected_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine rows: ``kafka_partition, kafka_offset, reason, value``."""
    return parse.rejected_records(records(spark, base_dir))


def rejected_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rows per reason, repeats counted."""
    return parse.rejected_reason_counts(rejected_records(spark, base_dir))


def notification_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fact row per valid notification."""
    return fact_rows(spark, base_dir)


def request_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten-column detail record of each valid recharge request."""
    return requests(spark, base_dir)


# Province dimension


def province_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code-to-name pairs from the province file; fails on a code with two names."""
    return province_dim(spark, base_dir)


def province_dimension_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each line was loaded: loaded, skipped_short, repeated or conflict."""
    return dimension.province_dimension_audit(inputs.province_lines(spark, base_dir))


def province_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid notification with its province name, ``UNKNOWN`` when unnamed."""
    return enriched_facts(spark, base_dir).select("request_id", "province_code", "province")


def unknown_province_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes the dimension cannot name, with notification and request counts."""
    return enrich.unknown_province_codes(records(spark, base_dir), province_dim(spark, base_dir))


def province_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names given to two or more codes, with the codes sorted as text."""
    return dimension.province_name_collisions(province_dim(spark, base_dir))


# The core reports


def daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, successful amount, successes and summed latency per request day."""
    return reports.daily_kpis(fact_rows(spark, base_dir))


def minute_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful and total notifications per minute of request time."""
    return reports.minute_trend(fact_rows(spark, base_dir))


def hourly_province_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failures per (hour, province name); zero-failure groups are kept."""
    return reports.hourly_province_failures(enriched_facts(spark, base_dir))


def province_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successes and orders per province name."""
    return reports.province_volume(enriched_facts(spark, base_dir))


def province_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten provinces with most orders, ties by name, with success rate."""
    return reports.province_top10(province_volume(spark, base_dir))


def hourly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successes and successful amount per hour of request time."""
    return reports.hourly_revenue(fact_rows(spark, base_dir))


def request_failure_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failures per province and failures / requests as one-decimal text."""
    counts = reports.request_failure_counts(enriched_requests(spark, base_dir))
    return reports.request_failure_rate(counts)


def province_success_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every province's orders, successes and success rate as one-decimal text."""
    return reports.province_success_rate(province_volume(spark, base_dir))


def daily_success_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: orders, successes and success / orders as a fraction."""
    return reports.daily_success_rate(daily_kpis(spark, base_dir))


def reconcile_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cross-checks over five reports of one parse of the log.

    The enriched facts are checkpointed (to the session's checkpoint
    directory) once, so the five reports read compact typed rows instead of
    each parsing the JSON bodies again.
    """
    checkpoint_base(spark)
    e = enriched_facts(spark, base_dir).checkpoint(eager=True)
    f = e.drop("province")
    return reports.reconcile_reports(
        reports.daily_kpis(f),
        reports.minute_trend(f),
        reports.province_volume(e),
        reports.hourly_revenue(f),
        reports.hourly_province_failures(e),
    )


def daily_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily counter rows for the whole input (see ``sinks.counters``)."""
    return counters.daily_counters(daily_kpis(spark, base_dir))


def minute_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """``key, field, value`` rows of the per-day minute hashes."""
    return counters.minute_counters(minute_trend(spark, base_dir))


# Further analytics


def hourly_failure_rate_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (hour, province): orders, failures and failures / orders."""
    return analytics.hourly_failure_rate_by_province(enriched_facts(spark, base_dir))


def province_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successes and successful amount per province name."""
    return analytics.province_revenue(enriched_facts(spark, base_dir))


def peak_minute_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's minute with most successes, ties going to the earliest."""
    return analytics.peak_minute_per_day(minute_trend(spark, base_dir))


def daily_top10_provinces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, the ten provinces with most orders (ties by name)."""
    return analytics.daily_top_provinces(enriched_facts(spark, base_dir), 10)


def hour_of_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, successes and amount per hour of day over all days."""
    return analytics.hour_of_day_profile(fact_rows(spark, base_dir))


def failure_code_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed notifications per (day, result code as sent)."""
    return analytics.failure_code_breakdown(notes(spark, base_dir))


def latency_stats_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and min / max / mean latency per province name."""
    return analytics.latency_stats_by_province(enriched_facts(spark, base_dir))


def negative_latency_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notifications stamped before their request: a clock or data fault."""
    return analytics.negative_latency_records(fact_rows(spark, base_dir))


def duplicate_request_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request ids carried by more than one valid notification."""
    return analytics.duplicate_request_ids(fact_rows(spark, base_dir))


def unnotified_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid requests whose id no valid notification carries (repeats kept)."""
    rec = records(spark, base_dir)
    return analytics.unnotified_requests(facts.request_details(rec), facts.notification_facts(rec))


def request_notify_funnel_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per province: requests, requests notified, requests notified successfully."""
    codes = analytics.requests_by_code_and_outcome(records(spark, base_dir))
    return analytics.request_notify_funnel(enrich.attach_province(codes, province_dim(spark, base_dir)))


def request_amount_by_province_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and requested value per (request day, province name)."""
    return analytics.request_amount_by_province_day(enriched_requests(spark, base_dir))


def request_duration_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processing time of requests per (request day, province name)."""
    return analytics.request_duration_by_province(enriched_requests(spark, base_dir))


def province_failure_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours in which a province failed far more often than it usually does."""
    return analytics.province_failure_alerts(hourly_failure_rate_by_province(spark, base_dir))


def province_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successes and orders per (request day, province name)."""
    return analytics.province_daily_volume(enriched_facts(spark, base_dir))


def day_over_day_orders_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per (day, province) against the previous calendar day."""
    return analytics.day_over_day_orders(province_daily_volume(spark, base_dir))


def cumulative_daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals of orders, successes and amount in day order."""
    return analytics.cumulative_daily_kpis(daily_kpis(spark, base_dir))


def arrival_lag_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival on the topic minus notification time, per request day."""
    return analytics.arrival_lag_by_day(notes(spark, base_dir))


def service_mix_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per (UTC arrival day, lower-cased service) for JSON objects."""
    return analytics.service_mix_by_day(records(spark, base_dir))


def latency_median_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and the lower median latency (position ceil(n/2)) per day."""
    return quantiles.latency_median_by_day(fact_rows(spark, base_dir))


def approx_latency_quantiles_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact order count and approximate p50 / p90 / p99 latency per day."""
    return quantiles.approx_latency_quantiles_by_day(fact_rows(spark, base_dir))


def approx_distinct_request_ids_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact notifications and estimated distinct request ids per day."""
    return quantiles.approx_distinct_request_ids_by_day(fact_rows(spark, base_dir))


def approx_top_provinces(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten heaviest provinces by orders with their order counts."""
    return quantiles.approx_top_provinces(enriched_facts(spark, base_dir))


def hourly_orders_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-day orders per hour of day and province: the mean over all days of the log."""
    return forecast.hourly_orders_forecast(enrich.attach_province(notes(spark, base_dir), province_dim(spark, base_dir)))


# Topic positions


# Further monitoring views


def hourly_success_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of request time: orders, successes and successes / orders."""
    return analytics.hourly_success_rate(fact_rows(spark, base_dir))


def province_hour_of_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and successes per (province, hour of day) over all days."""
    return analytics.province_hour_of_day_profile(enriched_facts(spark, base_dir))


def rejects_by_arrival_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined records per (UTC arrival day, reason), to watch input quality."""
    return analytics.rejects_by_arrival_day(records(spark, base_dir))


# Audits of the log


def order_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's requests against its notifications, each message once."""
    return orders.order_reconciliation(records(spark, base_dir))


def log_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which fields each service sends, as which JSON types and since when."""
    return profile.log_field_profile(inputs.log(spark, base_dir))


def log_offset_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stretches of offsets that the log holds without a gap."""
    return profile.log_offset_coverage(inputs.log(spark, base_dir))
