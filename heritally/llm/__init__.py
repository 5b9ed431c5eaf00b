"""Text preprocessing for language model training: extraction, filtering, deduplication and mixing.

Operators take a DataFrame of documents with a ``text`` column. Those that compare documents also
require ``doc_id``. Unless documented otherwise, all operators follow these conventions:

* Each input row produces one output row with all input columns. A result column replaces an input
  column of the same name; no other column names are reserved. Empty input produces empty output.
* Null text is treated as an empty string, and text is never truncated, regardless of length.
* Rows with the same ``doc_id`` and ``text`` count as one document and get the same result. Documents are
  ordered by ``doc_id``, nulls last, with ties broken by the SHA-256 hash of the text.

Operators that need the whole corpus run Spark jobs eagerly and materialize their results under
``spark.checkpoint.dir``, so the results survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
