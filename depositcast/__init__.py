"""Predicts from web sessions which bank customers will open a fixed-term deposit within a week."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers used in tasks are serialized with the task closure and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
