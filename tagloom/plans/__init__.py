"""Predefined queries over a directory of tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each query module has a matching ``*_sql`` module with straightforward, unoptimized reference
implementations in DuckDB SQL. The tests compare the results of the two.
"""
