"""Operators that prepare text for training language models.

Nothing outside this package imports it, so it can be left out of an install.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel whole, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
