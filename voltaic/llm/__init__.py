"""Operators for preparing text corpora: filtering, de-duplication, encoding and sharding.

The functions that run inside Python tasks are shipped to the executors by
value, so a cluster needs the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
