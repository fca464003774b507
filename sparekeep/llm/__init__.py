"""Text corpus preprocessing for language model training.

Unless documented otherwise, `docs` is a DataFrame with an integer `doc_id` and a string `text`.
Other columns are passed through, except that an output column overwrites an input column of the
same name. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
