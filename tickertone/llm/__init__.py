"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the landed ``documents``, ``conversations`` and ``embeddings``
tables.  Functions that run inside tasks are sent to executors by value, so
workers do not need this package on their import path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
