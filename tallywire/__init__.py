"""Spark jobs for SMS revenue reporting, a city directory and its lookup telemetry."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
