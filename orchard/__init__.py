"""orchard: Spark-native profiling, statistics, text models and learning jobs.

Every public job is a plain function that takes a ``SparkSession`` (and paths or
DataFrames) and returns a lazy ``DataFrame``; Catalyst plans the work.
"""

__version__ = "0.1.0"
