"""PySpark jobs for time-series feeds: landed responses to bronze and silver tables, and reports.

The few helpers that run as Python on executors (footer reads, fetch calls, per-block
correlations) are shipped with their tasks by value, so executors need only PySpark and
pyarrow, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
