"""fareflow: a PySpark warehouse for taxi-trip records and trip event streams.

The package loads raw trip files, keeps tables up to date with idempotent and
incremental writes, builds a deduplicated star schema with revenue reports,
checks data quality and computes event-time windows over trip streams. Every
job is a function over DataFrames, so Catalyst plans each one as a whole.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python tasks (the stateful session
# merge) are shipped by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
