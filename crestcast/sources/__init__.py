"""Sources and sinks: Parquet tables, trace and feature files, and updatable tables."""
