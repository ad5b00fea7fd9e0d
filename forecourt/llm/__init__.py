"""Operators that prepare a text corpus for training language models.

They take DataFrames with a bigint `doc_id` and a `text` column. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
