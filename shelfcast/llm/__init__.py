"""Text corpus preparation for LLM training: redaction, filtering, deduplication and packing.

Documents are rows with an integer `doc_id` and a `text`. All operators handle edge cases alike:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Rows with a null id are dropped. Rows sharing an id are deduplicated (`frames.deduplicate_by_id`).
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. If an operator passes them through, an output column
  overwrites any input column of the same name, as with `withColumn`.

Intermediate tables are written to the session's shared checkpoint directory, and all randomness is
derived from hashes of the data, so results are unaffected by executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
