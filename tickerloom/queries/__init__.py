"""Built-in entry points of the form ``query(spark, data_dir) -> DataFrame``.

Each query reads the input tables of one data folder. Queries that write output use a new folder
under the session's shared checkpoint folder, and never modify their inputs.

Most queries have a matching ``*_SQL`` constant with an equivalent DuckDB query that is not tuned
for scale. It serves as documentation and as the reference implementation in tests.
"""
