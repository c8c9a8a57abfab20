"""Structured Streaming jobs.

Each job class takes streaming DataFrames and its `Folders`. `run()` processes the input until the
job is stopped, and `result()` reads the output so far. Results are independent of row order,
batch boundaries and restarts.

Functions that take `spark` and `data_dir` replay that directory's tables through a job and
return the final result. The matching `*_sql` module defines the same result in DuckDB SQL.
"""
