"""Batch reports.

Each module defines DataFrame transformations, followed by the jobs that take `(spark, data_dir)`
and run those transformations on a folder of source tables.
"""
