"""Ready-to-run jobs.  Each takes a SparkSession and the folder holding the input tables
(``<dir>/<table>.parquet``) and returns the result DataFrame without running it."""
