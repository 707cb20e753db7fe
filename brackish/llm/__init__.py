"""Training data preparation for language models: filtering, deduplication, scoring, mixing, formatting and packing.

Nothing else in the library imports this package. Its NumPy kernels are pickled by value and shipped with the tasks, so
executors need numpy, pyarrow, xxhash and tokenizers installed, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
