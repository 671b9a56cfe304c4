"""Statistical models of the measurements.

All work that scales with the data runs in Spark. NumPy only handles fixed-size summaries, such as a
6 x 6 covariance matrix, or bounded batches within a task.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
