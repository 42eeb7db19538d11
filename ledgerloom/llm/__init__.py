"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing and tokenization.

Every operator takes DataFrames and returns a DataFrame. Documents have `doc_id` and `text` columns. Unless
its docstring says otherwise, an operator returns one row per input row, including duplicates, preserves
the other columns, and overwrites any existing column with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle UDFs and their helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
