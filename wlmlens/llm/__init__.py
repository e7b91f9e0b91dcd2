"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to DataFrames with
its parameters, and a job ``(spark, folder)`` that applies it to a table of a
corpus folder (``<folder>/<table>.parquet``).
"""
