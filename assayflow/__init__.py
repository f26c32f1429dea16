"""assayflow: Spark jobs that ingest, validate and reconcile laboratory test results for samples on 96-well plates.

Report files and plate messages are read as DataFrames, judged row by row with built-in column expressions,
de-duplicated with aggregates and joins, classified under versioned rules, and merged into the sample store,
the warehouse copy and the robots' pick list. Every step is a function from DataFrames to DataFrames.
"""

__all__ = ["session"]
