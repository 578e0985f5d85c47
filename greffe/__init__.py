"""Company-register and annual-accounts analytics on PySpark.

``greffe.plans`` contains the runnable jobs. They are built from ``functions`` (column expressions),
``operators``, ``analytics`` and ``models`` (DataFrame transformations), ``streaming`` (incremental table
maintenance) and ``sources`` (reading and writing data).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the package by value so its code ships with each task and needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
