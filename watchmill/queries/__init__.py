"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

A constant ending in ``_SQL`` is the DuckDB reference query for the function above it, written
against views named after the tables. The library never runs this SQL; tests compare the results.
"""
