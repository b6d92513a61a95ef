"""termtrends: find growing, shrinking and popular terms in dated headlines with Spark.

The package is a set of DataFrame -> DataFrame operators (``operators``), column
expressions (``functions``), readers and writers (``sources``), end-to-end jobs over a
table root (``plans``) and Structured Streaming jobs (``streaming``).
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
