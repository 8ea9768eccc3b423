"""Batch jobs. Each takes a SparkSession and the location of the shop's tables, and returns a DataFrame.

Jobs that write output take `out_dir`, which defaults to a new directory under ``spark.checkpoint.dir``.
Where a job's result can be expressed in SQL, a constant next to the job holds a DuckDB reference query for the tests.
"""
