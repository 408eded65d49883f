"""labspark: research-data jobs on Spark.

Loads article files and compressed archives into tables, keeps object tables and
snapshots current without duplicates, cleans daily case reports into series, joins
measures to region outlines, builds the tables behind maps and charts, and trains
and evaluates MLlib models, as plain functions over DataFrames on the caller's
SparkSession.
"""

__version__ = "0.1.0"
