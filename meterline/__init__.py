"""meterline: taxi-trip ELT and analytics as composable Spark DataFrame functions.

The package loads monthly trip files into a typed raw table, cleans and enriches
the trips, builds daily, hourly and per-zone marts and the reports on top of
them, profiles raw data, runs declarative data-quality checks and monitors the
warehouse's usage logs. Every operator is a function from DataFrames to a
DataFrame built on Spark's own operators, so Catalyst plans, prunes and
pushes down the whole chain.

Layout:

* ``functions`` - column-expression helpers (boundary differences, half-up
  ratios, code decoding, bucketing) and the code dictionaries.
* ``sources``   - landing-file scans, the exactly-once loader, the CSV lookup,
  manual inserts, versioned table publishing and the landing audit.
* ``operators`` - staging, enrichment, marts, reports, profiling, quality
  checks and monitoring.
* ``plans``     - the full build with checks between layers, and the
  incremental enrichment.
* ``streaming`` - Structured Streaming versions of the enrichment and of the
  daily mart.
* ``jobs``      - ready-to-run jobs taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
