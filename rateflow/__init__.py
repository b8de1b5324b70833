"""Interest-rate and inflation time series on Apache Spark.

Downloads land as JSON files, are appended to a raw log (bronze), typed and merged into a keyed table
(silver) and rolled up to monthly real rates (gold). See the README for an overview of the packages.
"""

__version__ = "0.1.0"
