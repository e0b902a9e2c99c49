"""Operators that prepare text and vectors for training language models.

Functions that run inside tasks are sent to the executors together with the
job, so executors need numpy, PyArrow and the tokenizer libraries, but no
install of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
