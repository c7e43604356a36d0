"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage. Operators that add columns overwrite input columns with
the same names and pass the rest through; operators that return a new table ignore any extra input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only numpy, Arrow, xxhash and tokenizers installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
