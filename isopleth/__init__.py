"""Spark jobs that land, load, select and map gridded weather forecasts."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the helpers used in Python tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
