"""Sources and sinks: topics, document stores, Parquet tables, relational and Cassandra tables."""
