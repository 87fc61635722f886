"""Prepare text corpora for training language models. Nothing else in the library depends on this package.

Every operator processes full texts of any length, returns no rows for empty input, and reads only the specified
columns, so other columns may have any name. Each operator's docstring covers nulls, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task's closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
