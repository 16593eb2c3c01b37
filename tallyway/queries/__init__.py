"""Named queries over a directory of Parquet tables.

Each query is a function that takes `(spark, folder)` and returns a DataFrame. Queries write any files or
tables under the shared checkpoint directory. If a query can be expressed in SQL, the adjacent `*_sql` module
contains the equivalent DuckDB SQL, and the tests compare the two results.
"""
