"""keyflow: keyed event analytics on Spark DataFrames.

The same operators run on batch tables and on Structured Streaming sources:
record parsing, routing, running counts and sums, lookups against changing
reference data, per-key state and timers, bounded iteration, dataset sharding
and delivery to files, topics, SQL tables and key-value stores. Ready-made jobs
cover road traffic (flow counts, vehicle routes, speeding alerts), click counts
and word counts.

Layout:

* ``functions``  column expressions (tokenizing, strict number and time parsing)
* ``sources``    table, folder and topic readers
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      the jobs, each a function of ``(spark, root)`` over the input tables
* ``streaming``  stream forms of the jobs and the helpers that run them
* ``sinks``      writers for files, topics, SQL tables and key-value stores
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Python code that runs inside tasks (Arrow-batch loops, store clients) is
# shipped with the task, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
