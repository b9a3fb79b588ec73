"""Operators that prepare a text corpus for training a language model.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. Unless
documented otherwise, null text is treated as empty, IDs may be null or duplicated, each input row
produces one output row, and result columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
