"""Operators for preparing training text: each module holds one operator and its job.

Every operator selects the columns it needs by name, so further columns of the
input, whatever they are called, never reach it; every job takes
``(spark, folder)`` with the input tables as Parquet in ``folder``.
"""
