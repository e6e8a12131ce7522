"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Its Python functions are pickled by value with
each task, so executors need NumPy, PyArrow and xxhash but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
