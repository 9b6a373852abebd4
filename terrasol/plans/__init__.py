"""Named jobs.  Each public ``*_job`` function takes ``(spark, base)`` where ``base`` is a folder of Parquet tables."""
