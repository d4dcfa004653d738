"""quarry: web-log metrics, item co-occurrence recommendations, word-model spam
filtering, text jobs, keyed-cell roll-ups, warehouse SQL and micro-batch stream
counts, written as Spark DataFrame, SQL and Structured Streaming plans.

Every operator takes and returns DataFrames (or Columns), so Catalyst plans the
whole job: filters and projections reach the Parquet scan, aggregations run
partially before the shuffle, and joins are chosen by size at run time (AQE).
"""

__version__ = "0.1.0"
