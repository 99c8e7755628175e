"""Spark jobs for the data work around a fleet of tabular income classifiers.

Ingest and verify landed census files, validate them against a feature contract, split
and fingerprint them, build features, fit and score Spark ML pipelines, compute exact
evaluation metrics, detect input and output drift, analyse prediction and request logs,
and gate model promotion, all as DataFrame-in, DataFrame-out operators.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions used inside tasks (pandas UDFs, mapInPandas) are shipped by value,
# so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
