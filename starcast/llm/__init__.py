"""Text corpus preparation for language-model training: extract, filter, deduplicate, decontaminate and mix.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Ids are expected to be unique, and each
operator documents how it handles duplicates. Nothing else in starcast depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need only NumPy, PyArrow and tokenizers, not starcast itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
