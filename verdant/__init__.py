"""verdant: food-footprint analytics on Apache Spark.

The library turns raw food-balance sheets, per-kilogram impact factors and
socio-economic indicator pages into a star-schema warehouse, then answers
footprint questions over it: per-country snapshots and trends, baselines,
profiling, statistical tests, regression, clustering and batch scoring of
what-if scenarios and stated diets.

Every operator takes and returns Spark DataFrames; nothing is collected
except bounded summaries (a 5x5 covariance, a handful of quantile edges,
fitted models).
"""

__version__ = "0.1.0"
