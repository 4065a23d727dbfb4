"""Replay-safe writers: partitioned partial tables, counter stores, JDBC
tables and topic publishing."""
