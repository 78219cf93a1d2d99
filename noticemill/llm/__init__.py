"""Operators that turn a raw corpus into training data for language models. See this package's ``README.md``."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors need its dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
