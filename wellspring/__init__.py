"""wellspring: Spark jobs for environmental station time series.

Reservoir storage, streamflow, snowpack and daily climate readings arrive
from agency APIs as raw responses and as flattened readings.  The package
turns them into one validated table of daily observations with provenance,
and provides DataFrame operators for station catalogs, percent of normal,
water-year statistics, co-location matching, cross-source reconciliation,
data-quality profiling, pivots and incremental refresh.

Layout:

* ``functions`` - column expressions shared by the operators.
* ``sources``   - table readers with declared schemas, payload parsers and
  catalog parsers, writers.
* ``operators`` - DataFrame-in, DataFrame-out transformations.
* ``plans``     - jobs of ``(spark, tables_dir)`` that read the tables and
  run the operators end to end.
* ``streaming`` - the incremental refresh on Structured Streaming.
"""

__version__ = "0.1.0"
