"""Table readers and the lake: stage tables as Parquet or CSV."""
