"""Forecasting models.

Walk-forward validation fits one model per month on largely overlapping data, so these estimators
train the models for all test months in shared passes. Tasks return only partial sums, whose size
is independent of the row count.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
