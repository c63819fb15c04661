"""The named jobs. Each takes ``(spark, data_dir)`` and returns its result DataFrame."""
