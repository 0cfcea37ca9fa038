"""Text corpus preprocessing for language model training.

The operators take and return DataFrames; ``jobs`` runs them on the tables in a data directory. An
operator that adds columns overwrites existing columns of the same name and preserves all others.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
