"""Operators that prepare a corpus for training language models.

Each takes a DataFrame with the columns `doc_id` (an integer) and `text`. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- A null `doc_id` sorts last. Rows with the same id and text count as one document and get the same result.
  Rows with the same id but different text are separate documents, and neither precedes the other.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
