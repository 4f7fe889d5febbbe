"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write output also accept an ``output_dir``, which defaults to a new directory in the cluster's
shared storage. A companion ``<module>_sql`` module provides the DuckDB reference SQL used by the tests.
"""
