"""Built-in queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Queries that also publish tables accept an ``output`` location. If it is omitted and no results directory is
configured, they publish to the shared scratch directory, where the tables persist until the application exits.
"""
