"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

Plans never modify their dataset. Plans for write jobs run against a temporary copy in the shared
directory and return the written output. Each module has a companion ``*_sql`` module with equivalent
DuckDB queries, which the tests use as a reference.
"""
