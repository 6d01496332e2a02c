"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with `doc_id` and `text` columns; other columns are ignored, regardless of name.
Null text is treated as empty, and empty input produces an empty result. Operators that evaluate each document
independently return one row per input row. Those that compare documents first apply `corpus.deduplicate_by_id`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
