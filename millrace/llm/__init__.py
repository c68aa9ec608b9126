"""Operators that turn raw documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- words are delimited by ASCII whitespace, and null text is treated as empty;
- texts are never truncated, regardless of length;
- every input row produces one output row, even with duplicate rows, duplicate ids or null ids,
  and empty input produces an empty result with the usual schema;
- other columns pass through, except that a result column replaces one of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
