"""Operators that prepare text, page and vector tables for model training.

Each module holds one operator as functions of DataFrames; :mod:`.queries`
applies them to a folder of tables.  Nothing else in the library imports
this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to the executors with their code, so a
# job runs on a cluster whose machines have no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
