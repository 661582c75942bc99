"""Prepare a text corpus for language-model training: filter, deduplicate, scan, mix, pack and store.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- null text is treated as empty, and text is never truncated, regardless of length;
- a null ``doc_id`` is a valid id, but non-null ids always take precedence over it;
- empty input produces an empty result with the usual schema;
- other columns may have any name. If one collides with an output column, the output column replaces it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
