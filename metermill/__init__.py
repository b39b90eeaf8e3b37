"""metermill: a Spark-native cleaning job for monthly taxi-meter trip records.

Raw monthly Parquet files are read under a declared schema, decoded, labelled,
joined to the zone dimension, validated, deduplicated per period and published
as day-partitioned Parquet (clean and quarantine), with every rejected row
accounted for, and loaded into a warehouse table over JDBC.

Subpackages:

- ``functions``: column builders (time decoding, code labels, flags, duration, speed)
- ``operators``: DataFrame -> DataFrame steps (lookups, enrichment, validation,
  deduplication, rejection tracking, audits, reports)
- ``sources``: typed Parquet scans, period scans, the CSV dimension, the landing area
- ``sinks``: period-partitioned Parquet replaced whole, JDBC tables
- ``plans``: the monthly job, backfills, reruns and resumes, warehouse loads
- ``streaming``: the same job over files as they arrive
- ``jobs``: each job run over a folder of tables, as ``(spark, tables_dir)`` callables
"""

__version__ = "0.1.0"
