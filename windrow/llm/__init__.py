"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage. Its operators handle edge cases consistently:

- They read only the columns they reference, so other columns may have any name.
- Null text is treated as an empty string unless documented otherwise. Text is never truncated.
- Row-wise operators return one output row per input row, regardless of its id.
- Operators that compare or rank documents first apply :func:`tables.deduplicate_documents`:
  rows with a null id are dropped, and rows that share an id count as one document.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
