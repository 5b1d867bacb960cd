"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write tables also accept an output ``folder``. If it is omitted, they write to a scratch directory that
exists until the application ends.

Where a query can be expressed in plain SQL, a ``*_SQL`` constant next to the function holds the equivalent DuckDB
statement, and the tests compare the two results.
"""
