"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own general interface plus the job
``(spark, base_dir)`` that applies it to a whole table. Task functions are
pickled by value, so Python workers need not be able to import this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
