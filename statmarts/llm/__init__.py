"""Corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text`` column. Unless
documented otherwise, every operator follows this contract:

- Each input row is returned once, with its original columns plus the output columns. An output
  column overwrites an input column of the same name; all others are preserved, whatever their name.
- Null text is treated as an empty string, and text is never truncated.
- Duplicate rows get the same result. IDs need not be unique, and null IDs sort last.
- Empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task functions by value, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
