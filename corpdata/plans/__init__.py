"""End-to-end jobs.

Each job takes ``(spark, data_dir)`` (plus its own parameters), reads the raw
tables it needs from ``data_dir`` and returns a DataFrame.  Jobs that maintain
a table write it to the session's shared folder (see :mod:`corpdata.session`).
Where a job's result can be stated in SQL, the module keeps that SQL next to
the job as a constant; the test-suite runs it in DuckDB against the same raw
tables and compares.
"""
