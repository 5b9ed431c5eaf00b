"""Predefined queries over a directory of Parquet tables.

Each query is a function of ``(spark, table_dir)`` that returns a DataFrame. Queries that run a job
with persistent output direct it to scratch space. Where the result can be expressed in SQL, a
``<QUERY>_SQL`` constant next to the function holds the DuckDB equivalent, and the tests compare the two.
"""
