"""carelens: hospital discharge and prescriber claims analytics on Spark.

The library is a set of functions from DataFrames to DataFrames.  Each
analysis reads the landed tables (or a maintained current table), cleans
them with built-in Spark expressions and aggregates them with one shuffle
per grouping key wherever the semantics allow.
"""

__version__ = "0.1.0"
