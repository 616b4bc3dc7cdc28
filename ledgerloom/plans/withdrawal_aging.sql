-- Pending withdrawals by currency and age band at 2026-12-01T00:00:00Z.
WITH p AS (
    SELECT currency, amount, pending_since,
           CASE WHEN pending_since > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 24 HOUR THEN 'UNDER_24H'
                WHEN pending_since > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 48 HOUR THEN '24H_TO_48H'
                ELSE 'OVER_48H' END AS band
    FROM withdrawal_requests WHERE status = 'PENDING'
)
SELECT currency, band, COUNT(*) AS withdrawals, CAST(SUM(amount) AS DECIMAL(20,8)) AS total_amount, MIN(pending_since) AS oldest_pending_since
FROM p GROUP BY currency, band
