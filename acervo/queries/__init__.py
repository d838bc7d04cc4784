"""Jobs and reports exposed as `(spark, data_dir)` functions over a directory of input tables.

Inputs are read-only. Jobs that write get their own scratch tables, seeded with the input rows.
The `*_sql` modules provide equivalent DuckDB queries that the tests use as a reference.
"""
