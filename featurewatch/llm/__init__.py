"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the batch functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
