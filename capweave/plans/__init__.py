"""Runnable jobs, grouped by subject area.

Every job is a function ``job(spark, source_dir, ...)`` in a subpackage's ``jobs`` module, and
returns a DataFrame. ``source_dir`` holds the tables named in ``sources.schemas.SOURCES``. Jobs that
write their result also take a ``data_dir``, which defaults to a scratch directory.

A ``.sql`` file next to the jobs is the reference query for the job with the same name, written in
plain DuckDB SQL and not tuned for scale. The tests compare each job with its reference query.
"""
