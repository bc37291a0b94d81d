"""Prepare training data for language models: filter, deduplicate, mix, format and encode a corpus.

Document operators read the columns `doc_id` (an integer) and `text`. Other columns never affect the result,
regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, pandas, PyArrow and xxhash installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
