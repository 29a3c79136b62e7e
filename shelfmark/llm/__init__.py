"""Text corpus preprocessing for language model training.

* Filtering: ``toxicity``, ``quality``.
* Deduplication: ``exact_dedup``, ``simhash``, ``embedding_dedup``.
* Sensitive data: ``pseudonyms``, ``secret_scan``.
* Dataset assembly: ``mixing``, ``sharding``, ``byte_bpe``.
* ``jobs`` applies each operator to the tables in a data directory.

A documents table requires an integer ``doc_id`` and a ``text`` column, and may have arbitrary extra columns.
Operators with their own output schema ignore the extra columns. Operators that add columns overwrite any with the
same name. Operators that return documents preserve all columns. Empty input produces empty output.

Task code is pickled by value, so executors need its dependencies installed but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
