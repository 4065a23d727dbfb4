"""Recharge monitoring analytics on Apache Spark.

The package turns a mobile recharge (prepaid credit) service log -- JSON
messages on a topic -- into typed records, quarantines unusable messages,
attaches province names from a text dimension and derives the operational
reports: daily and minute totals, hourly revenue, failures by hour and
province, request failure rates and province rankings.  Every report is a
pure ``DataFrame -> DataFrame`` function, so batch jobs and Structured
Streaming micro-batches share the same code.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
