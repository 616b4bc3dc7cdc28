-- The settlement run log with trade dates, run times and unfinished runs.
SELECT DISTINCT ON (batch_id) batch_id, settlement_date,
       settlement_date - CASE isodow(settlement_date) WHEN 1 THEN 4 WHEN 2 THEN 4 WHEN 7 THEN 3 ELSE 2 END AS trade_date,
       status, entries_processed, (epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0 AS run_seconds,
       finished_at IS NULL AS unfinished, error_message
FROM settlement_batches
