"""Connectors: Parquet tables, topic archives and Kafka, HTTP fetches."""
