"""staylens: short-term-rental marketplace analytics on Spark.

The package turns listing, calendar, review and neighbourhood tables into
market, host, guest, neighbourhood and profiling reports.  Every public
operator is a lazy DataFrame transformation built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans partial aggregation before each shuffle.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
