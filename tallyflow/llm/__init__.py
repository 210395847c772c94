"""Preparation of text corpora for language-model training, as Spark jobs over documents and web pages.

Python functions of this subpackage are sent to executors with the jobs that call them, so that executors
need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
