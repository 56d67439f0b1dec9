"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it."""

import sys

from pyspark import cloudpickle

# Pickle functions by value, so executors need NumPy and Arrow installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
