"""Text corpus preparation for language model training: filtering, deduplication, scoring and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

* Operators preserve all input rows and columns and append their output columns. An output column replaces an
  input column of the same name; no other name collisions are possible.
* Null text is treated as an empty string. Texts are never truncated.
* Documents are ordered by ``doc_id``, nulls last. Different texts with the same id are distinct documents,
  ordered by text hash. Rows with the same id and text represent a single document: each gets the same
  result, and neither is treated as a duplicate of the other.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
