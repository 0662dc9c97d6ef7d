"""Text preprocessing for LLM training: filtering, deduplication, archiving and packing.

Document operators take a DataFrame with an integer `doc_id` and a `text` column. Ids are expected
to be unique and non-null; each operator documents how it handles null and duplicate ids.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
