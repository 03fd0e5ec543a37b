"""A Spark warehouse for daily euro exchange rates: ingest, clean, validate, publish and analyse."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few numpy helpers with their tasks, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
