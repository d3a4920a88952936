"""tillstar: a retail sales warehouse on Spark.

The library cleans a product master, parses and validates raw transaction
feeds, enriches sales with customer and product attributes (in batch, as of a
point in time, or as a stream), builds and checks a star schema, and answers
OLAP questions over it.

Every operator is a DataFrame-to-DataFrame function built from Spark SQL
expressions, so Catalyst plans it and the same code runs on one machine or a
cluster. Jobs that read and write storage live in :mod:`tillstar.plans` and
:mod:`tillstar.streaming`; :mod:`tillstar.jobs` exposes one callable per query
taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
