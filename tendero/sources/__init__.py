"""Sources and sinks: named Parquet or CSV tables under a storage prefix, CSV text, JDBC."""
