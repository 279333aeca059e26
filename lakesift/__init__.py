"""Batch cleansing and validation of landed contact and listing data on Spark.

The package is organised by the kind of work each module does:

* ``functions``  column expressions (name cleaning, phone standardization, fingerprints)
* ``operators``  DataFrame -> DataFrame transforms (batch filters, cleansing, reconciliation,
  checks, synthetic data)
* ``sources``    readers and writers for landing folders, zone tables, files, JDBC and config
* ``plans``      multi-step jobs: validation suites, regression comparison, raw/bronze/silver runs
* ``streaming``  Structured Streaming ingestion of landing folders
"""

__version__ = "0.1.0"
