"""Predefined queries. Each takes a SparkSession and the input table folder, and returns a DataFrame.

Queries that write data also take an ``output`` folder, which defaults to a new folder under
``spark.checkpoint.dir``.
"""
