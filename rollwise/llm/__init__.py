"""Operators for preparing language-model training corpora.

Every operator takes DataFrames and returns DataFrames; ``queries`` holds the
ready-made jobs that read a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the tasks that use
# them, so the library needs to be installed only where jobs are started.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
