"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with a bigint ``doc_id`` and a string ``text``, and follows these conventions:

* Null text is treated as empty, and empty input produces an empty result.
* No unique key is assumed. Rows with the same ``doc_id`` but different text are distinct documents, and a null
  ``doc_id`` sorts last. Each operator documents how it handles duplicate rows.
* Operators that return their input rows pass all other columns through, regardless of name or value.
  Only a column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
