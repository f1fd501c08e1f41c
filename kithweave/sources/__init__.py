"""Sources and sinks: typed Parquet tables, delimited text lines and landed review feeds."""
