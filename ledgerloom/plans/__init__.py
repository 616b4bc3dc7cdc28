"""Whole jobs over a folder of ledger tables.

Each function takes ``(spark, root)``, where ``root`` is the folder holding
one ``<table>.parquet`` per ledger table, and returns the job's result as a
DataFrame. Jobs that must leave state behind (a merged table, a journal
batch, a run-log row) write it under :func:`ledgerloom.session.job_dir`.
"""
