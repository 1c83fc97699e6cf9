"""Preparation of text corpora for training language models.

The functions that run in Python workers are pickled by value, so executors need the
libraries these modules import (numpy, pandas, xxhash) but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
