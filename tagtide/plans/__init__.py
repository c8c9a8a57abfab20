"""Batch reports and table jobs over stored data.

A function that takes `spark` and `data_dir` reads its tables from that directory and returns
its result. The corresponding `*_sql` module defines an equivalent DuckDB query, which the
tests use as the reference implementation.
"""
