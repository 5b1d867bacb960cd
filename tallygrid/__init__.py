"""Exact statistics, sorting, distances and sparse linear algebra for large numeric tables on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task functions by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
