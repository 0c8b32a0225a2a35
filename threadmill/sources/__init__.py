"""Sources and sinks: Parquet tables, databases, message topics and the cursor."""
