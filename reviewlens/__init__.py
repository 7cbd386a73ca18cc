"""reviewlens: review analytics and rating models as Spark DataFrame jobs.

Every public function takes and returns DataFrames (or writes tables under a
path the caller gives), so the same code runs on a laptop session and on a
cluster. Sub-packages:

- ``functions``  column expressions: white space, tokens, dates, sentiment rules
- ``sources``    tables, delivered JSON lines, shards, dictionaries, reports, models
- ``operators``  cleaning, ids, profiling, features, text, items, similarity,
                 evaluation and models
- ``plans``      end-to-end preparation and reporting jobs
- ``streaming``  incremental ingestion of delivered review files
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python tasks (pandas kernels, training steps) are shipped by value, so
# executors run them without the package being installed there.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
