"""Readers for the service log (table, JSON-lines files, file stream, Kafka),
the province dimension file and the saved consumer positions."""

from rechargewatch.sources.log import (
    LOG_SCHEMA,
    kafka_log_stream,
    kafka_options,
    read_log_lines,
    read_log_table,
    log_file_stream,
)
from rechargewatch.sources.provinces import read_province_lines, read_province_text

__all__ = [
    "LOG_SCHEMA",
    "kafka_log_stream",
    "kafka_options",
    "read_log_lines",
    "read_log_table",
    "log_file_stream",
    "read_province_lines",
    "read_province_text",
]
