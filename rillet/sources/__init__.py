"""Readers for landed Kafka records, text/CSV files, inline rows and JDBC tables."""
