"""Text encoders and per-level heads: scoring, distributed training and storage."""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
