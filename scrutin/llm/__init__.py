"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames. Numpy and Arrow run inside
tasks where a built-in expression cannot state the work; Spark partitions,
shuffles and joins it.
"""
