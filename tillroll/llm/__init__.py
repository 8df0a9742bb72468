"""Preparation of language-model training data: deduplication, filtering, formatting and mixing.

Every module takes and returns DataFrames. ``queries`` holds thin jobs over a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
