"""Jobs over the stored tables. Every public job takes (spark, data_dir) and returns a DataFrame.

``duckdb_sql`` holds SQL constants that state what many of the jobs return, for testing them on DuckDB.
"""
