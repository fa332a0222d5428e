"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

A plan runs a job or report on the directory's tables and writes any output to a new scratch directory. Where the
result can be expressed in plain SQL, an adjacent ``*_SQL`` constant holds the equivalent DuckDB query, which the
tests use as the reference for the plan.
"""
