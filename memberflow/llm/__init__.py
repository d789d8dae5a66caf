"""Text corpus preprocessing for language model training.

Each module implements one DataFrame operator, and `queries` applies them to a data directory. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
