"""Sources and sinks: parquet tables, CSV, JSON service responses, the store, JDBC, SQL."""
