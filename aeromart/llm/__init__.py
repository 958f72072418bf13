"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. They read only the
columns they specify, so other columns may have any name. Filtering operators return the retained
rows unchanged. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
