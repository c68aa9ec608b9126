"""End-to-end jobs over a folder of device telemetry tables, called as ``plan(spark, data_dir)``.

A plan runs the library's steps from input to stored result and returns that result. Streaming
plans run real checkpointed streams. Each run writes to a new workspace in the shared folder.
The ``*_sql`` modules define equivalent DuckDB queries, and the tests compare the results.
"""
