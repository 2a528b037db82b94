"""Predefined jobs that run on a folder of tables; see :mod:`millweir.sources.datasets` for the schemas.

Every job is a function ``(spark, data_dir)`` that returns its result as a DataFrame. Jobs that
write data also take an ``output`` folder, which defaults to a new folder under
``spark.checkpoint.dir``. A streaming job resumes when rerun with the same ``output``.

``sql/`` contains DuckDB reference queries for many of the jobs; the tests compare job results against them.
"""
