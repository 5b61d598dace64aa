"""kestrel: batch and streaming data jobs written as Spark DataFrame plans.

Every job is a function from DataFrames (or a folder of tables) to a DataFrame,
so jobs chain with ``DataFrame.transform`` and leave planning to Catalyst.

Python functions that run on executors (user functions, per-partition
functions) are shipped by value, so workers need not have this package
installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
