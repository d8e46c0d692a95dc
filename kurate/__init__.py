"""kurate: dataset curation on Spark.

Annotation state, metadata profiling, embedding search and selection metrics,
prototype classifiers, prediction review, job/event analytics and
import/export, written as DataFrame -> DataFrame functions that run on the
executors. ``kurate.plans`` wires each function to a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Python workers (Arrow batch
# steps, streaming state) are shipped with the task by value, so executors do
# not need the package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
