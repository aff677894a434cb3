"""Batch jobs.

Each job is a function that takes a Spark session and the directory of input tables, and returns a
DataFrame. Jobs that write also accept an ``output_dir``. If it is omitted, they write to scratch
storage that lasts for the lifetime of the application. Jobs never modify their input.

Where a module's results can be expressed in SQL, a sibling ``NAME_sql`` module provides the DuckDB
reference queries used by the tests.
"""
