"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames; ``queries`` applies them to a directory of tables.
Unless documented otherwise, all operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input yields an empty result with the usual schema.
- Output columns overwrite input columns of the same name. All other columns are unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
