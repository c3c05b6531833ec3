"""Operators that turn a text corpus into training data for language models.

They take DataFrames with an integer ``doc_id`` and a ``text`` column, and share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. If an operator passes them through, its output columns overwrite
  input columns of the same name.

Each operator documents how it handles null and duplicate ids and how it breaks ties.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
