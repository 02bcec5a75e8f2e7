"""Spark jobs for medical device lineage, image transfer logs and imaging archives."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so this package does not have to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
