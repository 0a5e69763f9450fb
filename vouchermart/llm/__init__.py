"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library imports this package. Unless documented otherwise:

- Operators read an integer ``doc_id`` and the full ``text``, treating null text as empty.
- Operators return one row per input row, so empty input produces an empty result.
- Rows with the same id and text are duplicates and get the same result. Rows that share only an
  id are distinct documents. Null ids are preserved and sort last.
- Additional columns may have any name. When they are passed through, an output column replaces an
  input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
