"""Object-storage usage and cost analytics on Spark.

Landed bucket-size metric series become validated, date-partitioned bucket
snapshots (in batch, per logged run, or incrementally with Structured
Streaming); a nested price list becomes one price per region and storage
class; the two are joined into daily cost, latest-size and growth reports.

Everything is expressed with built-in DataFrame operations so that Catalyst
plans it and Tungsten runs it; no Python UDF is used.
"""

__version__ = "0.1.0"
