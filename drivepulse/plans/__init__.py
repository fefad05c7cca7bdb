"""End-to-end jobs: each reads a folder of tables and returns its result.

Every job function has the signature ``job(spark, tables_dir) -> DataFrame``.
Jobs whose result can be stated in SQL carry that SQL (DuckDB dialect, the
tables registered as views under their own names) as a module constant next
to the job, used by the tests as an independent check.
"""
