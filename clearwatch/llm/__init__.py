"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame.
Code that runs in Python workers is shipped with the jobs by value, so
executors need the third-party packages only, not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
