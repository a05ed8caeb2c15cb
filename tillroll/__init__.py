"""tillroll: sales-transaction analytics on Apache Spark.

Every operator is a function from DataFrame to DataFrame (usable with
``df.transform``), built from Spark's own relational operators so Catalyst can
prune columns, push filters into the Parquet scan and plan partial
aggregations.  Python runs on executors only for per-series model fits.

Sub-packages:

* ``functions``  -- column expressions (revenue, month keys, tolerant parsers)
* ``sources``    -- readers and writers (Parquet tables, sheets, CSV uploads, CSV export)
* ``operators``  -- sales, series, customer, cohort, model and recommendation operators
* ``plans``      -- whole jobs that chain operators and write their tables
* ``streaming``  -- Structured Streaming versions of the incremental jobs
* ``jobs``       -- one callable per named job, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions of this package that run on executors (Arrow-batched helpers,
# per-series fits) are serialized by value, so executors need no copy of
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
