"""Runnable jobs. Each takes ``(spark, data_dir)`` followed by job-specific options and returns a DataFrame.

``data_dir`` is the location of the input tables; see :class:`fundflow.sources.tables.Inputs`. Jobs that write also
take ``warehouse_dir``. If omitted, they do a dry run in a temporary warehouse that lasts until the application exits.
"""
