"""Named queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

A data directory holds the tables in `tickflow.sources.tables.TABLE_SCHEMAS` as `<name>.parquet`.
Queries that run a job give it a new directory under `spark.checkpoint.dir` and return its output.
The `.sql` file next to each query contains the equivalent DuckDB SQL, used by the tests.
"""
