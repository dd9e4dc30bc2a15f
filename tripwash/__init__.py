"""tripwash: trip-record profiling, cleaning, encoding and reporting on Spark.

The package is organised by what each layer does:

* ``functions``  -- column expressions (dates, rounding, names, text rules).
* ``sources``    -- table readers, declared schemas, file and catalog writers.
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks: profiling,
  cleaning, imputation, outlier detection and repair, encodings, geocoding.
* ``plans``      -- end-to-end jobs that read trip tables from a folder and
  compose operators: the green and yellow cleaning jobs, and the reports.
* ``streaming``  -- Structured Streaming ingest of arriving trip files.

Operators that learn from data split into a *fit* half, which runs one
aggregate job and returns small parameters, and an *apply* half, which is a
pure projection (or a size-checked broadcast join), so that Catalyst keeps
the whole repair inside one whole-stage-codegen span.
"""

__version__ = "0.1.0"
