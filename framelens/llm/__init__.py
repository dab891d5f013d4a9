"""Corpus preparation for language model training: filtering, deduplication, mixing and packing.

Each operator has its own module, and ``queries`` applies them to a directory of tables. Nothing
else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
