"""Runnable batch jobs, one package per area.

Every job takes ``(spark, data_dir)`` and returns its main result as a DataFrame. A job that also
writes files takes an ``output_dir``. Where a result can be expressed in SQL, a ``.sql`` file next
to the job holds the reference query that the tests compare it against.
"""
