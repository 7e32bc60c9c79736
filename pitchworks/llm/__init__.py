"""Operators that prepare a text corpus for training a language model."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
