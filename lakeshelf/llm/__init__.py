"""Operators that prepare text for training language models: cleaning, de-duplication, scoring, tokens and packing."""

import sys

from pyspark import cloudpickle

# Workers get these functions with the job, so the package need not be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
