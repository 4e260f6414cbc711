"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface and the query that
applies it to a folder of tables (``documents``, ``labels``, ``benchmark``,
``pages``).  Rows keep their identity: an operator returns one row per input
row, whatever other columns the input carries, unless it says otherwise.
"""

import sys

from pyspark import cloudpickle

# Send the functions of this package to the Python workers whole, so that
# executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
