"""End-to-end jobs. Each public job takes ``(spark, data_dir)`` and returns a
lazy DataFrame; ``*_from`` variants take DataFrames so jobs compose."""
