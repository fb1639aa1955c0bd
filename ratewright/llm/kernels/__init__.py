"""Vectorised kernels that run inside Spark tasks on grouped, size-bounded batches."""

import sys

from pyspark import cloudpickle

# Pickle kernels by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
