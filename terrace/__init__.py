"""terrace: layered (Raw -> Silver -> Gold) sales-warehouse jobs on Spark.

The package is a set of DataFrame -> DataFrame operators plus the jobs that
compose them:

* ``sources``   -- readers: Parquet tables, dated raw folders, CSV, JDBC, and
  the extract jobs that land source tables in the raw layer.
* ``sinks``     -- writers: dated raw folders, versioned layer tables, upserts,
  catalog registration and the append-only run log.
* ``functions`` -- ``Column`` helpers (calendar parts, profit, margin, flags).
* ``operators`` -- cleaning, deduplication, mart building, KPIs and
  data-quality checks.
* ``plans``     -- end-to-end batch jobs (marts, medallion loads, retail,
  quality reports) with the signature ``job(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
