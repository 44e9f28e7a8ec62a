"""Operators for preparing text, web-page and embedding corpora for language-model training.

Functions that run inside Spark tasks are sent along with each job, so
executors need numpy, pyarrow and xxhash but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
