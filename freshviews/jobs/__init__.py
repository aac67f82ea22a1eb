"""Runnable jobs. Each takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a DataFrame; jobs that store results write under the
session's work root (see :func:`freshviews.session.work_root`).

Where a job's result can be stated as plain SQL over the source tables, its
module holds that SQL as a constant named ``<JOB>_SQL``, used by the tests to
check the job with DuckDB.
"""
