"""Operators that turn raw text into training data for language models.

Most take *documents*: a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, null text is treated as empty, duplicate rows count as separate documents,
other columns are unaffected regardless of their names, and empty input produces empty output.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
