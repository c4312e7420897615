"""Training-data operators: text corpora in, cleaned and packed training data out.

Each module holds one operator; ``jobs`` applies them to stored tables.
Functions that run in Python workers are shipped by value, so executors need
no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
