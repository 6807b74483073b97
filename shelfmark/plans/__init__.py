"""Named queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that run a full job write its outputs to a new scratch directory and return the stored
data. The ``*_sql`` modules contain reference implementations in plain DuckDB SQL, which are not
designed to scale; the tests compare each query with its reference.
"""
