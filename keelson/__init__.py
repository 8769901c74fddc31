"""keelson: table sync, data-quality checks and operational reporting on Spark.

The package is organised by what a module does:

* ``sources``   - reading tables and saved API responses, writing result tables.
* ``functions`` - Column expressions (JSON text, job status parsing, names).
* ``operators`` - DataFrame-to-DataFrame building blocks (filters, joins,
  latest-row selection, the snapshot merge).
* ``plans``     - complete jobs built from those blocks, each with a
  ``*_job(spark, tables_root)`` entry point that reads the tables by name.
* ``streaming`` - Structured Streaming versions of the monitoring and sync jobs.

Everything runs as Spark DataFrame plans; nothing collects data to the driver
except single scalars (a latest timestamp, a list of extract times).
"""

__version__ = "0.1.0"
