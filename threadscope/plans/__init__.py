"""Runnable jobs: each takes a SparkSession and the folder holding the landed
tables, reads what it needs with declared schemas and returns the result
DataFrame. Jobs that write (sinks, history tables) put their files in a fresh
folder under ``spark.checkpoint.dir`` and return what they wrote."""
