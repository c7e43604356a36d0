"""Predefined queries over a directory of input tables, each a function taking ``(spark, data_dir)``.

Queries that write tables also take ``output_dir``. Reusing a directory resumes from its existing state;
if omitted, a new directory is created under ``spark.checkpoint.dir``.

Each query module has a ``<module>_sql`` counterpart with simpler reference implementations in DuckDB SQL.
The tests compare their results.
"""
