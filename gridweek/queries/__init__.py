"""Predefined queries over a data folder. Each is a function of ``(spark, data_folder)``.

Queries are self-contained: a query that needs a model trains it first. Any stored outputs and rejected
records are written to a new folder under ``spark.checkpoint.dir``. The ``*_sql`` modules provide
independent reference implementations in plain DuckDB SQL, which the tests compare the queries against.
"""
