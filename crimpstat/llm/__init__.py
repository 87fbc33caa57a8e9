"""Operators that prepare text corpora for language-model training.

Each module holds one operator (a function from DataFrames to a DataFrame) and
the published query that applies it to whole tables. Nothing outside this
package imports it.

Functions that run in Python workers are shipped by value, so executors need
only the third-party libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
