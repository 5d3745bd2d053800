"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as an empty string, each input row produces one output
row regardless of its id, extra columns are ignored regardless of their names, and empty input
produces empty output. Each document is processed whole by a single task, which needs about 20 bytes
of memory per byte of text, or up to 60 if the text is a single unbroken word.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
