"""wlmlens: warehouse workload analytics on Spark.

Computes health metrics of a data warehouse (statement run times, queue
waits, spills, costly filters, table skew, vacuums, alerts) from its system
telemetry held as Spark tables, keeps them in a partitioned history table,
and offers the hourly metrics as backfilled series and Structured Streaming
jobs.  Every metric is a plain DataFrame function; nothing is collected to
the driver.
"""

__version__ = "0.1.0"
