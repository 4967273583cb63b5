"""Built-in queries over a directory of raw input tables. Each takes ``(spark, data_dir)``.

Queries that run a job write to a new directory under ``spark.checkpoint.dir`` and return the stored output.
Queries expressible in plain SQL have a DuckDB reference query alongside them, and the tests compare the results.
"""
