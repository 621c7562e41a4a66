"""Readers and writers: the rental tables, the raw tab-separated export,
delimited and Parquet folders, and GeoJSON neighbourhood shapes."""
