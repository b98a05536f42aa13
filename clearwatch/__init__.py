"""clearwatch: deforestation-monitoring analytics on Apache Spark.

The package turns delivered satellite alert records, the yearly clearing-rate
file and the monthly fire-count matrix into a validated Silver table, loads a
star-schema warehouse incrementally and safely on reruns, checks its integrity
and publishes Gold aggregates as views and Brazilian-format exports.

Layout:
  functions/  column builders (date parsing, number parsing, lookups)
  sources/    readers and writers (stored tables, CSV layers, dBASE files)
  operators/  DataFrame -> DataFrame transformations (cleaning, analytics)
  plans/      warehouse, Gold and quality jobs that read and write tables
  streaming/  Structured Streaming versions of the ingest and load jobs
  jobs/       one function per named job, taking (spark, data_dir)
"""

__version__ = "0.1.0"
