"""The payments jobs: staging, current state, history, reconciliation,
reports, data checks and the daily run.

Each job exists twice: as a function over DataFrames, which is what a
pipeline composes, and as a job function ``name(spark, data_dir)`` that
reads the raw tables below ``data_dir`` and returns the job's result.
"""
