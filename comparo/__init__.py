"""Property-comparables analytics on Spark.

Turns lot-level registry records into clean sales, benchmarks unit prices by
district, size band and street, scores listings against comparable sales,
validates and ingests new listings, and costs properties over scenario grids.
Every operator is a ``DataFrame -> DataFrame`` transformation built from
Spark's own functions.
"""

__version__ = "0.1.0"
