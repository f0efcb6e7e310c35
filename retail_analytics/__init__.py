"""Spark-native analytics for pharmacy point-of-sale data.

The package is organised by layer:

* ``sources``   - table schemas, readers and writers (Parquet, text logs, binary
  configuration files, clustered lookup tables).
* ``functions`` - pure ``Column -> Column`` expressions (lot decoding, log parsing,
  Windows-1251 text, configuration line rules, console integers).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (reservations, cheapest
  linked lots, log aggregates, configuration rewrites, host classification).
* ``plans``     - end-to-end jobs that read a folder of tables and return the result.
* ``streaming`` - Structured Streaming versions of the log, order and config jobs.

Every operator is expressed with built-in Spark SQL expressions, so Catalyst can push
filters and projections into the scans and whole-stage codegen covers the hot paths.
"""

__version__ = "0.1.0"
