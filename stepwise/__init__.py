"""stepwise: Spark-native analytics for ordered entity histories.

The library turns a table of steps (one row per job held by a person) into
histories, training samples, text features, a label taxonomy, next-step
classifiers and evaluation reports. Every function takes and returns Spark
DataFrames, so the work is planned by Catalyst and runs distributed.
"""

__version__ = "0.1.0"
