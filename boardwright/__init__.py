"""Sales dashboards and version-controlled report publishing on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python tasks by value, so that executors don't need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
