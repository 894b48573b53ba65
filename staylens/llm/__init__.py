"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Tasks carry these modules' functions with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
