"""Jobs over named tables: each function takes ``(spark, data_dir)`` and returns a DataFrame."""
