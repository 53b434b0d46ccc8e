"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator accepts any DataFrame with the required columns, returns
one row per input row (including duplicates), and passes all other columns through. Output columns
overwrite input columns of the same name. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
