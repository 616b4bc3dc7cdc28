"""ledgerloom: double-entry bookkeeping of brokerage cash on Spark.

The package turns deposit, order and withdrawal events into a balanced,
de-duplicated, append-only journal; derives balances and buying power;
runs T+2 settlement and the hold-expiry and withdrawal-timeout sweeps; and
reconciles the journal against balance snapshots and bank statements.
Money is always ``decimal(20,8)``; nothing is computed in floating point.

Layout:

* ``sources``   typed readers and writers of the ledger tables and feed
* ``functions`` column expressions shared by the operators
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     whole jobs over a folder of tables, one per report or batch
* ``streaming`` the same jobs as checkpointed Structured Streaming queries
"""

__version__ = "0.3.0"
