"""Prepare text corpora for language-model training: filtering, deduplication and mixing.

Every operator takes a DataFrame of documents and returns it with columns added. Input columns
pass through unchanged, unless an output column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
