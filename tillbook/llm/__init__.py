"""Operators that turn a corpus of documents into training data for language models.

They cover cleaning (``line_dedup``, ``suffix_dedup``, ``simhash``, ``spelling``), filtering and
scoring (``url_filter``, ``quality_rules``, ``quality_knn``, ``toxicity``, ``lm_scoring``), vector
search (``voronoi``) and dataset assembly (``importance``, ``mixing``, ``packing``). Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
