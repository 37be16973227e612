"""Transaction cost analysis on Apache Spark.

The package ingests market quotes, joins executed orders to nearby quotes in time and computes the
cost of each execution. See the README for an overview of the subpackages.
"""

__version__ = "0.1.0"
