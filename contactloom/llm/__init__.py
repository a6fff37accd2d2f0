"""Text corpus preparation for language model training: cleaning, deduplication and tokenization.

Each operator takes a DataFrame with ``doc_id`` (bigint) and ``text``. Unless documented otherwise:

- All input rows and columns are preserved, and the operator's output columns are added. An input
  column with the same name as an output column is overwritten; no other name can collide.
- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Operators that compare documents identify them by ``doc_id``. Rows that share an id count as one
  document, and rows with a null id are excluded from comparison.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
