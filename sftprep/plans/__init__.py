"""Named jobs over a folder of tables.

Each job takes a session and the folder holding the tables as
``<name>.parquet`` and returns a DataFrame; jobs that write output write
under the session's shared checkpoint folder and return what they wrote,
read back.  Reference SQL for the jobs whose result SQL can state lives in
``sftprep/plans/sql`` and runs on DuckDB over the same tables.
"""
