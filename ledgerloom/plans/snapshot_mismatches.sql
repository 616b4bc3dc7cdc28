-- Recently active accounts whose snapshot differs from the all-time journal sum; as of 2026-12-01T00:00:00Z.
WITH imp AS (
    SELECT DISTINCT account_id FROM journal_entries
    WHERE created_at >= TIMESTAMPTZ '2026-11-30 20:00:00+00' AND effective_date >= DATE '2026-11-24'
), led AS (
    SELECT j.account_id, SUM(CASE direction WHEN 'DEBIT' THEN amount WHEN 'CREDIT' THEN -amount END) AS bal
    FROM journal_entries j JOIN imp ON imp.account_id = j.account_id GROUP BY j.account_id
)
SELECT led.account_id, CAST(COALESCE(b.balance, 0) AS DECIMAL(20,8)) AS snapshot_balance, CAST(led.bal AS DECIMAL(20,8)) AS ledger_balance,
       'SNAPSHOT_MISMATCH' AS issue_type, 'HIGH' AS severity, sha256('SNAPSHOT_MISMATCH|' || led.account_id) AS issue_fingerprint
FROM led LEFT JOIN account_balances b ON b.account_id = led.account_id
WHERE COALESCE(b.balance, 0) <> led.bal
