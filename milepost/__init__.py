"""Milepost tracks customers from a closed sale through onboarding to go-live, using Spark."""

import sys

from pyspark import cloudpickle

# Pickle the library's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
