"""Predefined queries over a snapshot, a directory with one Parquet dataset per table.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries never modify the snapshot: those that
run a job with persisted output use a new working directory and return what the job wrote there.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, where the query can be expressed in SQL.
The SQL constants are named after the queries, and the tests compare their results.
"""
