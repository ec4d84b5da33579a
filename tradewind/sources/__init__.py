"""Readers and writers: Parquet tables, landed files, Kafka topics, JDBC."""
