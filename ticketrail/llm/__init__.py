"""Operators that prepare a text corpus for training language models.

Each operator takes and returns a DataFrame. Unless documented otherwise, it preserves all rows (including
duplicates) and all columns. An added column overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
