"""End-to-end jobs. Functions named ``*_job`` take ``(spark, data_dir)``."""
