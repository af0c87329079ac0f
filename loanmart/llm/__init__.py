"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
