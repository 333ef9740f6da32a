"""Entry points that run each job on a folder of tables. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries that write output use a scratch directory under ``spark.checkpoint.dir`` and return the written data. For
queries with exact results, ``sql/<name>.sql`` holds the reference DuckDB SQL that the tests compare the job against.
"""
