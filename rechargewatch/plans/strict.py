"""Strict mode: any rejected record, unknown province code or dimension
conflict stops the job with an error instead of being quarantined or
labelled ``UNKNOWN``.

The checks are expressions in the plan (``raise_error``), evaluated by the
executors as rows stream through, so nothing is collected to validate the
input first.  ``strict_mode_run`` runs the main reports that way and
reports, per report, whether it passed and the error that stopped it.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargewatch.operators import dimension, enrich, facts, parse, reports
from rechargewatch.operators.dimension import UNKNOWN
from rechargewatch.plans import inputs


def strict_records(records: DataFrame) -> DataFrame:
    """``records`` that fail on the first rejected row."""
    message = F.concat(
        F.lit("rejected record ("),
        F.col("reason"),
        F.lit(") at partition "),
        F.col("kafka_partition").cast("string"),
        F.lit(" offset "),
        F.col("kafka_offset").cast("string"),
    )
    # Every report filters on the kind first, so the check sits there.
    guard = F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.col("kind"))
    return records.withColumn("kind", guard)


def strict_provinces(enriched: DataFrame) -> DataFrame:
    """``enriched`` that fails on the first code the dimension cannot name."""
    message = F.concat(
        F.lit("unknown province code: "), F.coalesce(F.col("province_code"), F.lit("<missing>"))
    )
    guard = F.when(F.col("province") == UNKNOWN, F.raise_error(message)).otherwise(F.col("province"))
    return enriched.withColumn("province", guard)


def strict_reports(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The main reports with every strict check in their plans."""
    records = strict_records(parse.classify_log(inputs.log(spark, base_dir)))
    dim = dimension.province_dimension(inputs.province_lines(spark, base_dir))
    f = facts.notification_facts(records)
    e = strict_provinces(enrich.attach_province(f, dim))
    req = strict_provinces(enrich.attach_province(facts.request_details(records), dim))
    return {
        "daily_kpis": reports.daily_kpis(f),
        "province_volume": reports.province_volume(e),
        "request_failure_rate": reports.request_failure_rate(reports.request_failure_counts(req)),
    }


def strict_mode_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run each strict report; one row per report with its outcome.

    Columns: ``report``, ``status`` (``passed`` or ``failed``), ``row_count``
    (rows produced when it passed) and ``error`` (the error that stopped it).
    """
    outcomes = []
    for name, df in strict_reports(spark, base_dir).items():
        try:
            outcomes.append((name, "passed", df.count(), None))
        except PySparkException as exc:
            outcomes.append((name, "failed", None, str(exc).strip() or type(exc).__name__))
    return spark.createDataFrame(
        outcomes, "report string, status string, row_count long, error string"
    )
