"""tenantline: request-driven export of multi-tenant rows on Spark.

The library reads a queue of JSON export requests, validates and classifies
them, answers tenant lookups and recent-changes queries against a lakehouse
table, cuts the answers into per-tenant JSON array payloads and delivers them
to an HTTP endpoint with retries.  Every step is a DataFrame function (or a
Structured Streaming wrapper around one) that works on any table schema; the
tenant key and time columns are parameters.

Sub-packages:

* ``sources``   - table and queue readers (snapshot, incremental, landed queue)
* ``functions`` - column expressions (request parsing, JSON encoding, headers)
* ``operators`` - DataFrame -> DataFrame building blocks (lookups, batching, ...)
* ``plans``     - composed jobs (the export, clause-honouring answers, reports)
* ``streaming`` - the continuous forms of the jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions and endpoint objects of this package run inside Python workers
# (mapInPandas, applyInPandas).  Pickling the package by value lets them run
# on executors where the package is not installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
