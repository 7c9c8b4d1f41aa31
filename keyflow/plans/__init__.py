"""Queries: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the topic and table dumps as
``<name>.parquet``.  Where a query's result can be stated in SQL, the SQL sits
beside the query as a ``*_SQL`` constant (DuckDB dialect, over views named
after the tables) and the tests compare the two.
"""
