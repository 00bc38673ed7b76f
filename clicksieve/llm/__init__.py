"""Operators that turn crawled documents into training data for language models.

Unless documented otherwise, each takes a DataFrame of documents and returns the same rows with additional
columns. Output columns overwrite input columns of the same name; all other columns pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
