"""Readers: files, JDBC databases, Cassandra, Kafka topics and their Parquet stand-ins."""
