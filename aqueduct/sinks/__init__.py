"""Writers: files, JDBC databases, Cassandra, Kafka topics and keyed folder layouts."""
