"""Date-partitioned Parquet tables and intermediate results, on any Hadoop-compatible file system."""
