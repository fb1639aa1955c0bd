"""Dense numerical kernels that run inside Spark tasks on grouped batches of bounded size."""

import sys

from pyspark import cloudpickle

# Serialise kernels by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
