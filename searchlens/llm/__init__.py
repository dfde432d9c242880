"""Prepare text corpora for training: filtering, deduplication, mixing, scoring and tokenization.

Operators take DataFrames and read only the specified columns, so other columns can have any name.
``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
