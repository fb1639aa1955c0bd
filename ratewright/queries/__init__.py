"""Entry points for running each job on a data folder. Each query takes ``(spark, data_dir)``.

The folder contains the tables defined in ``sources.tables``. Queries that write output use a new
folder under ``spark.checkpoint.dir``; call the underlying job directly to set the output path.

Queries that can be expressed in plain SQL have a brute-force DuckDB reference implementation in a
``<NAME>_SQL`` constant in the same module. The tests compare the two results.
"""
