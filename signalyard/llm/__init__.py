"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents, with columns `doc_id` and `text` by default. Operators that
add columns preserve all rows and all other columns, and overwrite any existing column of the same
name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
