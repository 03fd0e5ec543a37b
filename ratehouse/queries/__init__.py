"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

Queries that run a job use an isolated warehouse in the shared scratch folder and return the results
read back from it. Most have a ``*_SQL`` constant with an equivalent DuckDB query, written
independently of the Spark code; the tests compare the two.
"""
