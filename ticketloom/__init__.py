"""Support ticket cleaning, priority prediction and retrieval-augmented answer generation on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors do not need the package installed.
# Broadcast variables use standard pickle, so they must contain only built-in and NumPy types.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
