"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. All operators follow these conventions:

- Null text is treated as an empty string.
- Columns that an operator does not need are ignored or passed through, regardless of name.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written under `spark.checkpoint.dir`, so losing an executor only requires
  rerunning its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
