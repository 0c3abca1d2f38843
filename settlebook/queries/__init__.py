"""Job entry points, each taking ``(spark, data_dir)`` and returning a DataFrame.

Each job applies operators to the tables in a data directory. Jobs that write also accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each module has a
matching ``_sql`` module with equivalent DuckDB queries that the tests use as a reference.
"""
