"""Operators that prepare text corpora for language-model training.

Functions that run inside tasks are sent to the executors by value, so a
cluster needs no installed copy of this package.
"""

import twinmark
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(twinmark)
