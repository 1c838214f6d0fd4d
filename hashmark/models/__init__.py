"""Models fitted on the data feeds using Spark ML and aggregations."""
