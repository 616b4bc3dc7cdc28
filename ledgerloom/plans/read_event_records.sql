-- Each broker record of the feed once.
SELECT DISTINCT topic, "partition", "offset", "timestamp" AS record_time, "key", "value" FROM ledger_events
