"""Kernel approximation and spectral clustering on Spark DataFrames.

Operators share three table schemas:

* rows, ``id BIGINT, vec ARRAY<DOUBLE>``: a point set or a tall dense matrix;
* cells, ``row_id BIGINT, col_id BIGINT, value DOUBLE``: a sparse matrix or a weighted graph;
* labels, ``id BIGINT, label INT``: a clustering or the ground truth.

Ids are unique within a table of rows or labels, but need not be consecutive.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few batch functions are serialized with their tasks. Executors need
# NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
