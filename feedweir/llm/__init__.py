"""Operators that prepare text corpora for training language models.

Unless documented otherwise, an operator treats null text as empty, preserves all input rows and columns,
and overwrites any existing column with the same name as one of its output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
