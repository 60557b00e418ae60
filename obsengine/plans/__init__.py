"""End-to-end jobs over a folder of tables (`<dir>/<table>.parquet`).

Each public job takes (spark, table_dir) and returns a DataFrame; jobs that
write results put them in a fresh folder under the shared folder named by
`spark.checkpoint.dir`. SQL constants beside a job state its result for
DuckDB over the same tables and are used by the tests.
"""
