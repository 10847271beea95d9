"""The batch jobs, grouped by subject.

A job takes a session and a source and returns a DataFrame. Jobs that store something also take a
``target`` folder and use a scratch folder without one. A ``.sql`` file named like a job states the
same result in DuckDB's dialect, for cross-checking.
"""
