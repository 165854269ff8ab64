"""Text preprocessing for LLM training: filtering, deduplication, archiving and tokenization.

The operators take *documents*, rows with an integer ``doc_id`` and a ``text``. Null text is treated
as empty. Reports ignore all other columns, and filters pass them through unchanged, regardless of
their names. No other part of the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
