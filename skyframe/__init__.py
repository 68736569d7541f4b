"""skyframe: Spark-native analytics for large tables of aircraft movements.

The library is a set of DataFrame -> DataFrame functions (``operators``), column
expressions (``functions``), readers and writers (``sources``), composed jobs
(``plans``) and Structured Streaming jobs over the flight message feed
(``streaming``).  The caller owns the SparkSession; nothing here collects row
level data to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
