"""Bus telemetry on Spark: ingest GPS pings and stop events, clean and store them, analyse and map them."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python helpers used in tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
