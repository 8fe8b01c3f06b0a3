"""Corpus preparation for language model training: deduplication, scoring, mixing and tokenization.

The operators take and return DataFrames. Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship task code with each job, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
