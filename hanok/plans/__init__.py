"""Jobs: each function takes a session and the folder of landed tables and returns a DataFrame.

Jobs that store tables write under the session's shared folder
(``spark.checkpoint.dir``), one fresh sub-folder per run.  Module-level
``*_SQL`` constants state what some jobs return as DuckDB SQL over the same
tables; the test suite runs both and compares.
"""
