"""Ready-made jobs over a landing directory.

Each job takes a Spark session and the directory holding the landing tables
(``access_lines``, ``log_files``, ``request_log``, ``load_runs`` as
``<name>.parquet``) and returns a DataFrame. Jobs that write tables put
them in a fresh folder under the session's checkpoint directory.
"""
