"""Operators that turn crawled pages, documents, vectors and chats into training data for language models.

Each module implements one operator, and ``jobs`` applies them to a directory of tables. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
