"""Operators that prepare text for training language models: cleaning, deduplication, scoring and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need numpy, pandas and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
