"""rivulet: text and sensor-reading stream processing on Apache Spark.

Word counting, parsing and formatting readings, threshold routing, merging
inputs, rolling and latest per-key aggregates, user functions with setup and
teardown, and file, socket, broker and user-defined connectors, written as
DataFrame and Structured Streaming functions that run unchanged from a
laptop to a cluster.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python functions of this package that run in tasks (pandas maps, stateful
# functions, the seq-range source) travel by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
