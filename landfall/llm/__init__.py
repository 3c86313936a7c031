"""Text corpus preprocessing for language model training.

The operators clean, deduplicate, filter, mix and encode DataFrames of documents. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need it installed. Models are
# serialized in the function closures, which Spark broadcasts automatically when they are large.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
