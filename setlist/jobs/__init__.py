"""Runnable jobs: each reads the saved tables from a folder and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir, **params)``.  Jobs that
persist a table write it below the session's shared checkpoint folder (see
:mod:`setlist.workspace`) and return the table as read back.
"""
