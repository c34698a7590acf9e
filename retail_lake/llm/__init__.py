"""Preparation of language-model training data as Spark jobs.

Each module holds one operator with its own general interface; ``queries`` applies them to the
``documents``, ``pages`` and ``embeddings`` tables of a data folder. Functions that run in Python
workers travel by value, so executors need numpy, pandas and pyarrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
