"""Operators that prepare text corpora and embeddings for training language models.

Documents are rows with an integer `doc_id` and a `text`. All operators handle edge cases the same way:

- Other columns pass through unchanged, whatever their names. A column named like an output column is overwritten.
- Empty input produces an empty result with the usual schema.
- Texts are never truncated, regardless of length.

Each operator's docstring describes how it handles nulls, empty texts, ties and duplicate rows. Intermediate tables are
written to the shared directory in `spark.checkpoint.dir`, so that completed steps survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
