"""Demand forecasts and order quantities for every store and SKU, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Serialize library code with each task so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
