"""Operators that prepare a text corpus for training a language model."""

import sys

from pyspark import cloudpickle

from watchmill import errors

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
