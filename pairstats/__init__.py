"""Word-pair association mining on Spark: count, score and rank adjacent words over time."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
