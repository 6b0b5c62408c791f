"""Operators that turn crawled text into training data for language models.

Every operator is a function from DataFrames to a DataFrame; ``queries`` holds
the runs with production parameters over a folder of tables. Nothing else in
the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the code that they run, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
