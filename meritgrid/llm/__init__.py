"""Training corpus preparation: deduplication, filtering, extraction, archiving, search, mixing and packing.

Operators take DataFrames and read only their documented columns. Unless stated otherwise, rows with a null id are
dropped, the rest are deduplicated by id (see ``frames.deduplicate_by_key``), and empty input produces empty output.
Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
