"""tallyspark: per-user analytics profiles from a bookkeeping app's raw exports.

The library reads the app's three nightly feeds (ledger entries and account
snapshots carrying JSON in text cells, plus a flat device analytics feed),
normalises them into typed tables, computes transaction, account and device
features per user, joins them into one profile table and publishes it to
Parquet or a JDBC database. Everything runs as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
