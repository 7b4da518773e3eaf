"""Text corpus preparation for LLM training: filtering, deduplication, redaction, mixing and encoding."""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value, so executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
