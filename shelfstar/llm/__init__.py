"""Operators that turn crawled text into training data for language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

* They process every row without truncating text. Only classifiers are fitted on a bounded sample.
* They read only the specified columns. Operators that append columns overwrite any input column
  with the same name.
* Empty input produces an empty result with the usual schema.
* Intermediate tables are written to the cluster's shared directory, ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
