"""Sources and sinks: Parquet tables, review TSV files, text files, shared storage."""
