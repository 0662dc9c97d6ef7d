"""Built-in queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The directory holds the tables defined in `tallystar.sources.tables` and is never modified. A query
that wraps a job runs it in full, writing to a temporary directory that lasts for the application's
lifetime. Use the command line or `tallystar.plans` to write to persistent locations.

Each module has a companion `_sql` module with equivalent DuckDB SQL, which the tests use as a
reference implementation.
"""
