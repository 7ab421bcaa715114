"""Preparation of text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the task: executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
