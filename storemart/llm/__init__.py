"""Text corpus preprocessing for LLM training: extraction, filtering, deduplication and mixing.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Reporting operators return their own schema,
while operators that filter or rewrite the corpus preserve its columns, so extra columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need NumPy and PyArrow but do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
