"""Preparing text corpora for language-model training: one module per operation.

Nothing else in the library imports this subpackage.  The operators take DataFrames and
column names; ``queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
