"""Curate labelled image collections and train, evaluate and explain image classifiers on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run in Python workers are serialized with their tasks.
# Executors need numpy, pyarrow and PyYAML, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
