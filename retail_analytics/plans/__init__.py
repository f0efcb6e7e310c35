"""End-to-end jobs over a folder of tables.

Every job has the signature ``job(spark, tables_dir, ...)`` and returns a DataFrame.
Jobs that persist their result write it under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return the table read back, so callers never recompute
the whole lineage.
"""
