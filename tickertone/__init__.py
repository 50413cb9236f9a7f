"""Ticker news sentiment on Spark.

Turns landed news-feed deliveries and stored language-model replies into
per-ticker, confidence-weighted sentiment scores, labels and rankings.
Every job is a DataFrame transformation; see README.md for the catalogue.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run inside tasks are sent to executors by value, so workers do not need this package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
