"""Operators that turn a crawl into training data: filtering, deduplication, decontamination, mixing and sharding.

Documents are rows with ``doc_id`` and ``text`` columns. Operators that add columns overwrite existing columns of
the same name and preserve the rest. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, pandas and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
