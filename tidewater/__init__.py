"""tidewater: batch and streaming data jobs written on Spark's DataFrame API.

The package is organised by role:

* ``functions``  column expressions (text cleaning, dates, codecs, geometry)
* ``operators``  reusable DataFrame -> DataFrame building blocks (profiling,
  ranking, surrogate keys, change application, radius joins, ...)
* ``sources``    readers for files, staged drops and catalog tables
* ``sinks``      writers for files, catalog tables, JDBC and versioned tables
* ``plans``      the jobs and reports themselves, each taking DataFrames or a
  folder of input tables
* ``streaming``  Structured Streaming runners for the continuous jobs
"""

__version__ = "0.1.0"
