"""Corpus preparation for language-model training: filtering, deduplication, archiving and packing.

Nothing else in swipewatch depends on this package. Its helpers are pickled by value and shipped with
each task, so it need not be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
