"""cdmflow: raw patient records to the OMOP Common Data Model on Spark.

Submodules:

* ``operators``  DataFrame-to-DataFrame steps: code mapping, visits, facts,
  eras, ids, quality checks, profiles and analyses.
* ``plans``      the build of the whole CDM, its conformance to CDM 5.4,
  combining, publishing and incremental updates.
* ``sources``    stores (Parquet folders, JDBC), loading files, copying
  tables between stores.
* ``streaming``  Structured Streaming jobs over record streams.
* ``functions``  shared column expressions.
* ``jobs``       one function per named job, taking (spark, records_dir).
"""

__version__ = "0.1.0"
