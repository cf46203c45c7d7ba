"""Operators that turn a corpus of documents into training data for language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``jobs`` applies them to the tables below a data root.  Python work runs in
Arrow batches, on rows that Spark has partitioned.
"""

import sys

from pyspark import cloudpickle

# Executors receive these functions with the job, so they need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
