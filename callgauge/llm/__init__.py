"""Preparing text for language-model training: scoring, deduplication, decontamination, tokens, privacy.

Operators take and return DataFrames. Functions that run inside Python workers
are shipped with their tasks, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
