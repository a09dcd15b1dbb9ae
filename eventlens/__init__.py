"""eventlens: order-event, clickstream, log, text and table analytics on Spark.

Every operator is a function from DataFrames to DataFrames built from the
DataFrame, Spark SQL, Structured Streaming and ``pyspark.ml`` APIs.  The
``plans`` package holds one ready-to-run job per report; each takes a
``SparkSession`` and the folder holding the input tables.
"""

__version__ = "0.1.0"
