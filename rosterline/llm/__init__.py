"""Text preprocessing for language model training: filtering, deduplication, scoring, formatting and encoding.

Documents are rows with an integer ``doc_id`` and a ``text``. Every operator treats null text as empty,
returns an empty result for empty input, and is unaffected by other columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
