"""corpdata: Spark jobs for company-register and annual-accounts data.

The package turns raw register extracts, landed annual-account lines and saved
web responses into cleaned company records, yearly financial statements,
collection ledgers and report tables.  Every job is a lazy DataFrame plan;
only the functions in :mod:`corpdata.sources.store` write to storage.

Layout:

* ``sources``   -- reading raw tables and extracts, versioned table storage.
* ``functions`` -- column expressions (number formats, amounts, dates, text).
* ``operators`` -- DataFrame -> DataFrame building blocks per domain.
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` -- incremental versions of the gold and ledger jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
