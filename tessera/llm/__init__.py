"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames, and the job that
applies it to the ``documents`` or ``pages`` table of a root folder. Nothing else in the
library imports this package.

Common rules, unless a module says otherwise: a null text counts as empty, a result has
only the columns that the operator names (extra input columns never reach it, so their names
cannot clash), and an empty table gives an empty result.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's Python helpers by value, so they also run where it is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
