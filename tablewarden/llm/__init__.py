"""Text preprocessing for LLM training: filtering, deduplication, formatting and encoding.

Operators take DataFrames with a `text` column; those that compare documents also need an integer
`doc_id`. Text offsets are zero-based code point indices, and end offsets are exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
