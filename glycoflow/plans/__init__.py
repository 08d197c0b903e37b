"""End-to-end jobs. Every ``*_job(spark, data_dir)`` reads the raw tables of one study folder."""
