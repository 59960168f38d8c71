"""Support-ticket analytics on Spark: load, clean, encode, classify, vote and explain."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the few helpers that run in Python workers by value so that they ship with their tasks.
# Executors then need numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
