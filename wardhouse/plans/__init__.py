"""The lake's batch jobs, grouped by domain.

In each package the jobs take and return DataFrames. Its ``queries`` module runs them against a lake
directory, as functions of ``(spark, lake_dir)``, and its ``.sql`` files are plain DuckDB SQL
reference implementations that the tests compare results against.
"""
