"""Self-contained queries that run each job and report against a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. It treats ``data_dir`` as read-only and
writes any tables to a scratch directory that lasts for the lifetime of the Spark application. The ``*_SQL``
constant next to a query is the equivalent DuckDB SQL, which the tests use as a reference.
"""
