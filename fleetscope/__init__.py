"""fleetscope: Spark-native analytics for the operations data of a fleet of database hosts.

The package turns monitor snapshots into counter deltas, health indicators and
workload rankings; prunes, parses, filters and accounts for audit logs with rule
tables; reconciles desired against actual audit policies; and profiles catalogs,
tables and stored access plans.

Layout:

* ``sources``   -- readers and writers (Parquet with explicit schemas, delimited text,
                   JDBC, large-object side files).
* ``functions`` -- ``Column`` builders: exact integer and decimal arithmetic, the
                   counter-delta rule, quality bands.
* ``operators`` -- DataFrame -> DataFrame transformations, one module per domain.
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``: they read the tables,
                   apply operators and return a DataFrame; some also write tables.
* ``streaming`` -- Structured Streaming versions of the repeated ingest jobs.
"""

__version__ = "0.1.0"
