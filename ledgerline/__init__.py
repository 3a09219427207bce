"""ledgerline: change-data-capture warehouse operators on Spark.

Reusable DataFrame and Structured Streaming functions that collapse change
logs, merge landed feeds into current-state tables, keep type 2 history,
resolve facts against the dimension versions valid at event time, and serve
measures, certified views, data-quality checks, access policies and pipeline
health metrics over the result.
"""

__version__ = "0.1.0"
