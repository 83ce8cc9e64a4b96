"""Lending jobs and reports, built from the generic operators.

Functions that take ``(spark, data_dir)`` read the source tables from that directory and return
their main result. Any output tables are written to ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. The ``*_sql`` modules hold DuckDB reference queries used
to cross-check the results.
"""
