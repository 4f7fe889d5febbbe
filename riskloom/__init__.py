"""Risk scoring for health-screening records on Spark: validation, training, evaluation and scoring."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
