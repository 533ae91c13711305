"""tidewater: stage, publish and audit large alert datasets on Spark.

The package is a set of plain functions over DataFrames that run on the
caller's SparkSession:

* ``functions``  column expressions for index dates, geo points and text folding;
* ``sources``    table loading, file-listing snapshots and real folder trees;
* ``operators``  staging, catalog tables, index export, copies, sketches;
* ``plans``      ready-made jobs over the alert and file-listing tables;
* ``streaming``  the same jobs over the alert feed read as a stream.
"""

__version__ = "0.1.0"
