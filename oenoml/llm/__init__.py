"""Operators for preparing text to train language models on.

Each module holds one operator: a function from DataFrames to a DataFrame,
with its parameters as keyword arguments, and a query of ``(spark, data_dir)``
that applies it to a whole table.  ``words`` and ``tables`` are shared helpers.
"""
