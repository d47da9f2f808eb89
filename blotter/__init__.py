"""blotter: police incident analytics on Spark.

Counts, reports and arrest classifiers over large incident exports, written as
DataFrame, Spark SQL, Structured Streaming and MLlib operations.
"""

__version__ = "0.1.0"
