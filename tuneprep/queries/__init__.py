"""Predefined queries with default settings, each taking ``(spark, sf_dir)``.

``sf_dir`` contains the tables in ``tuneprep.schemas.TABLE_SCHEMAS`` as ``<name>.parquet``.
Queries that run a job write to a new folder under ``spark.checkpoint.dir`` and return the written
data. To choose the output path, call the job in ``tuneprep.plans`` directly.

Queries that can be expressed in SQL have a matching ``*_SQL`` constant with a DuckDB reference
implementation, and the tests compare the two.
"""
