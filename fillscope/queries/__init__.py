"""Entry points that run each analysis and job on a dataset folder with default parameters.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that write tables use a new
directory under the shared scratch folder, so the dataset is never modified. To persist the tables,
call the underlying function in ``fillscope.jobs`` or ``fillscope.streaming``.

Queries that can be expressed in plain SQL are followed by a ``<NAME>_SQL`` reference statement in
DuckDB's dialect, written for clarity rather than scale. The tests compare each query against it.
"""
