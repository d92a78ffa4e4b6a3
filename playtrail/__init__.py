"""Session, player and social analytics for game telemetry, on Apache Spark.

Every job is a function ``job(spark, data_dir)`` that returns a DataFrame, where ``data_dir`` contains
the raw tables. Jobs that use stored tables also take a ``warehouse_dir``, where they read existing
marts and write their own tables. If it is omitted, they use a new directory under
``spark.checkpoint.dir``. See :mod:`playtrail.jobs` for the full list of jobs.
"""
