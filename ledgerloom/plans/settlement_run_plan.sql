-- Skip, resume or run for each daily batch from 2026-10-01 to 2026-12-01.
WITH days AS (SELECT CAST(d AS DATE) AS settlement_date FROM generate_series(DATE '2026-10-01', DATE '2026-12-01', INTERVAL 1 DAY) g(d)),
b AS (SELECT DISTINCT ON (batch_id) batch_id, status FROM settlement_batches)
SELECT days.settlement_date, 'settlement-' || strftime(days.settlement_date, '%Y-%m-%d') AS batch_id, b.status,
       CASE WHEN b.status = 'DONE' THEN 'SKIP' WHEN b.status IS NULL THEN 'RUN' ELSE 'RESUME' END AS action,
       days.settlement_date - CASE isodow(days.settlement_date) WHEN 1 THEN 4 WHEN 2 THEN 4 WHEN 7 THEN 3 ELSE 2 END AS trade_date
FROM days LEFT JOIN b ON b.batch_id = 'settlement-' || strftime(days.settlement_date, '%Y-%m-%d')
