"""Text corpus preparation for language-model training: scoring, filtering, deduplication, packing and sharding.

Operators take a DataFrame with a `text` column. Those that compare documents also require `doc_id`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
