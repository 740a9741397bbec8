"""Named queries: functions of ``(spark, data_dir)`` over a directory of Parquet tables.

Each query composes operators and jobs to answer one question. ``data_dir`` is read-only: a query
that modifies tables writes to a working store overlaid on it. Each module has a companion
``*_sql`` module with reference queries in DuckDB SQL, which the tests compare results against.
"""
