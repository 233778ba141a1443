"""Monthly business, product and customer-experience metrics as Spark jobs."""

import sys

from pyspark import cloudpickle

from monthwise.period import DateRange, Period

__all__ = ["DateRange", "Period"]

# Pickle by value so the few helpers that run in Python workers are serialized with their task
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
