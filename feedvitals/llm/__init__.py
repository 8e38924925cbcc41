"""Text corpus preparation for language model training: filtering, deduplication, mixing and sharding.

See ``README.md`` in this directory for the list of operators. Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
