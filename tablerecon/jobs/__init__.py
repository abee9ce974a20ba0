"""Reconciliation jobs over a legacy and a rebuilt bank ledger.

Each job is a function of a SparkSession and the folder holding the tables
as ``<name>.parquet``, returning a DataFrame:

- :mod:`~tablerecon.jobs.checks`: counts, schemas, column roles, table sizes;
- :mod:`~tablerecon.jobs.exact`: exact bag differences, key diagnostics, fingerprints;
- :mod:`~tablerecon.jobs.tolerance`: keyed tolerance comparisons and the reports built on them;
- :mod:`~tablerecon.jobs.ledger`: control totals, balances, profiles and distributions;
- :mod:`~tablerecon.jobs.batch`: end-to-end validation, exports, restartable and incremental runs;
- :mod:`~tablerecon.jobs.streams`: comparisons kept current while the rebuilt ledger lands as a stream.
"""
