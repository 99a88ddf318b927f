"""Text corpus preparation for language model training: deduplication, filtering, scoring, mixing and archiving.

Operators read `doc_id` (an integer) and `text`, or `page_id`, `url` and `html`, from the input DataFrame.
Extra columns never cause conflicts, regardless of their names. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and Arrow but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
