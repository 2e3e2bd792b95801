"""Text corpus preprocessing for language model training.

The operators take documents with `doc_id` and `text` columns; some also use `lang` and
`source`. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
