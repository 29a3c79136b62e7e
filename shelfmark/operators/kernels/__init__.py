"""Sparse arithmetic kernels that run on executors over Arrow batches of term vectors."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
