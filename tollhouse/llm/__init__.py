"""Operators that turn a large corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- Rows with a null id are dropped, and rows that share an id are treated as one document (see ``corpus.documents``).
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Ties are broken by the smallest id, so results are deterministic across partitionings and task retries.
- Extra columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written to the shared ``spark.checkpoint.dir``, so losing an executor reruns only its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
