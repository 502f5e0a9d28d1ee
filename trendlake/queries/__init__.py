"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

The directory holds the Parquet tables listed in :mod:`trendlake.queries.inputs`. Queries that run
a job use a new directory under ``spark.checkpoint.dir`` and return the job's persisted output.
Queries expressible in SQL have an equivalent statement in ``sql/``, and the tests compare the two.
"""
