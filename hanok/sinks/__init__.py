"""Writers: Parquet tables partitioned by year, JSON Lines, VARIANT tables and message sinks."""
