"""Predefined queries over a directory of the standard tables, each called as ``query(spark, data_dir)``.

Queries that run a job accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide DuckDB SQL reference implementations for the tests.
"""
