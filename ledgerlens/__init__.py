"""ledgerlens: per-address features and labelled datasets from blockchain transfer ledgers.

Everything is a function from Spark DataFrames to Spark DataFrames. The sub-packages are:

- ``sources``: typed readers for the raw exports (Parquet and CSV) and table sinks.
- ``functions``: Column expressions (time parsing, case folding, Base58 decoding, gaps).
- ``operators``: ledger, feature, token, watchlist, label and graph operators.
- ``plans``: end-to-end jobs, each taking ``(spark, data_dir)`` and writing its tables.
- ``streaming``: Structured Streaming versions of ingestion, features and alerts.
- ``session``: session settings sized from the input, for deployments that want them.
"""

__version__ = "0.1.0"
