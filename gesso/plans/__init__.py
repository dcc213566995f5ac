"""The shop's jobs: feed validation, loads, warehouse builds, syncs, audits, reports, models.

Each module keeps DataFrame-to-DataFrame functions (the logic) apart from
``*_job(spark, source_dir, ...)`` entry points that read a folder of Parquet
tables (``<source_dir>/<name>.parquet``) and run the logic over all of it.
"""
