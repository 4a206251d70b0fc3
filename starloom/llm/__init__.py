"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and sharding.

The operators take documents as a DataFrame with `doc_id` and `text`. Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
