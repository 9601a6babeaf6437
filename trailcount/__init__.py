"""trailcount: load fitness-activity feeds into a typed store and report on them, on Spark.

The package turns raw JSON activity records (paged API responses or landed
JSON-lines files) into a clean 25-column activity table, loads that table
incrementally (batch or Structured Streaming), and produces monthly and yearly
reports.  Every step is a DataFrame -> DataFrame or Column -> Column function
built from Spark's own operators, so Catalyst plans it and the work spreads
over the cluster.
"""

__version__ = "0.1.0"
