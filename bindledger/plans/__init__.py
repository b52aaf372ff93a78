"""Batch jobs: each reads tables from ``data_dir``, applies operators and returns a DataFrame.

Jobs that write output take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each job module has a matching ``*_sql`` module that computes the same
results in DuckDB SQL, as an independent check.
"""
