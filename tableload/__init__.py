"""Config-driven loading of landed files into catalog tables, on Spark.

A job config names a landing folder, the ingestion log that remembers what
was loaded, the transforms to apply and the target table.  The package picks
the deliveries to read (a snapshot, the latest entry, or everything named
above the high-water mark), transforms them with built-in column
expressions, checks them against the target's layout, writes them in one
observed write, reconciles the counts and appends to the ingestion log.

Sub-packages:

* ``functions`` -- column expressions (strict dates, space removal, names).
* ``sources``   -- folder listings, delivery scans and metadata tables.
* ``operators`` -- marks, entry selection, layout comparison, transforms.
* ``plans``     -- the job runner, sinks and audit reports over the metadata.
* ``streaming`` -- the file-stream variant of the loader.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so executors do
# not need the package installed to run its Arrow-batched UDF bodies.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
