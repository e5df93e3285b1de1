"""threadscope: forum-activity analytics on Spark DataFrames and Structured Streaming.

The library turns landed forum tables (hot listings, authors, comment threads,
community profiles and rules) and a message log of JSON submission and profile
records into enriched records, per-batch leader summaries, thread statistics and
audit reports. Every job is a declarative DataFrame plan; nothing is collected
to the driver.
"""

__all__ = ["schemas"]
