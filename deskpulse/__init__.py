"""Spark analytics for the telemetry of a fleet of Linux desktops."""

import sys

from pyspark import cloudpickle

# Pickle the Python UDFs by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
