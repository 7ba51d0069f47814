"""Corpus preprocessing for language-model training: extraction, filtering, deduplication, packing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column (or ``url`` and
``html``). Unless documented otherwise, they preserve the input rows and columns and add their own.
An output column replaces any input column of the same name; no other names are reserved.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
