"""Built-in queries over a directory of input tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that write files also accept an `output_dir`,
which defaults to a new directory under `spark.checkpoint.dir`. Each module has a companion `_sql` module with DuckDB
reference implementations of the queries that can be expressed in SQL, and the tests compare their results.
"""
