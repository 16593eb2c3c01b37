"""Word statistics and road routing on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need numpy and pyarrow but not an installation of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
