"""Text corpus preprocessing for LLM training: filtering, deduplication, formatting and packing.

Document operators take a DataFrame with ``doc_id`` (integer) and ``text`` columns. Unless documented otherwise,
they all handle edge cases the same way:

* Null text is treated as empty, and a null ``doc_id`` is a valid ID. Other columns are never read.
* Every row is a document. Rows with the same ID, including exact duplicates, each get their own result.
* Text is never truncated. A task's memory usage is proportional to its longest document.
* Empty input returns an empty DataFrame with the usual schema.
* Operators that add columns overwrite input columns of the same name and preserve the rest. Operators named
  ``drop_...`` return exactly the input columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
