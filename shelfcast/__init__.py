"""Retail demand profiling, forecasting and safety-stock sizing on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``models`` the
forecasters and ``sources`` the readers and writers. ``plans`` and ``streaming`` combine them into
jobs that take a SparkSession and an input directory.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
