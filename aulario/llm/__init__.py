"""Training corpus preparation: filtering, deduplication, decontamination and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
