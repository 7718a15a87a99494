"""Predefined queries over a directory of the site's tables, each a function of ``(spark, data_dir)``.

They connect tables to reports, models and jobs using default settings. Queries that write output use a
new directory under ``spark.checkpoint.dir``, then read the output back and return it.

A ``NAME_SQL`` constant next to a query ``name`` computes the same result in plain DuckDB SQL. It is an
independent reference implementation, and the tests compare the two.
"""
