"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write also take `dest` and return its contents after the write. It defaults to a new directory
under `spark.checkpoint.dir`. History queries merge all snapshots, or only those from `since` onward.
"""

# Default date range for alert queries. The CLI always requires explicit dates.
ALERTS_FROM = "2025-02-01"
ALERTS_TO = "2025-06-20"
