"""Named jobs over a data folder.

Each public function takes a session and the folder holding the tables and
returns the job's result as a DataFrame. Beside a job, a `*_SQL` constant
states the same result in plain SQL over the tables (registered as views
under their names); tests run it in DuckDB as an independent check.
"""
