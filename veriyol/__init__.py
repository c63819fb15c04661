"""veriyol: Spark-native jobs over a population register, vector collections and host data.

The package is organised by role:

* ``sources``   – readers and parsers that turn stored tables and raw delivery lines into typed
  DataFrames.
* ``functions`` – Column expressions shared by many jobs (date parts, gender codes, vector maths).
* ``operators`` – DataFrame-in, DataFrame-out building blocks (statistics, rankings, models,
  locality-sensitive hashing, text and listing operators).
* ``plans``     – the named jobs: each takes ``(spark, data_dir)``, reads the tables it needs and
  returns its result DataFrame.
* ``streaming`` – Structured Streaming versions of the jobs that run on arriving data.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# Python functions that run inside tasks (pandas UDFs, mapInPandas) are shipped by value, so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
