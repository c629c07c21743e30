"""Readers: the shop's Parquet tables, text and delimited files, JSON, JDBC and Cassandra."""
