"""Operators that prepare text corpora for language model training."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each job and executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
