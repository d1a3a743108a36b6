"""eventlens: batch and streaming analytics over user and login event logs on Spark.

The package detects bursts of failed logins with time windows, enriches activity with
as-of, interval and stream-table joins, folds user commands into a changelog and a
current table, decodes and evolves schema-framed records from a message log, and
generates reproducible test datasets. Every operator is a function from DataFrames to
DataFrames, so the same code serves batch jobs and Structured Streaming queries.

Layout:

- ``sources``: typed readers for the tables and the message log, the record codec, sinks.
- ``functions``: column expressions shared by the operators.
- ``operators``: the DataFrame operators themselves.
- ``plans``: jobs that read a folder of tables, run operators and return results.
- ``streaming``: continuous versions of the jobs with checkpoints.
"""

__version__ = "0.1.0"
