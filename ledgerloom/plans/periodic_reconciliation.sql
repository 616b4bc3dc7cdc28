-- Issues found by the periodic run at 2026-12-01T00:00:00Z, grouped by type and fingerprint.
WITH imp AS (
    SELECT DISTINCT account_id FROM journal_entries
    WHERE created_at >= TIMESTAMPTZ '2026-11-30 20:00:00+00' AND effective_date >= DATE '2026-11-24'
), led AS (
    SELECT j.account_id, SUM(CASE direction WHEN 'DEBIT' THEN amount WHEN 'CREDIT' THEN -amount END) AS bal
    FROM journal_entries j JOIN imp ON imp.account_id = j.account_id GROUP BY j.account_id
), snap AS (
    SELECT 'SNAPSHOT_MISMATCH' AS issue_type, sha256('SNAPSHOT_MISMATCH|' || led.account_id) AS issue_fingerprint, 'HIGH' AS severity,
           led.account_id, CAST(NULL AS VARCHAR) AS reference_id
    FROM led LEFT JOIN account_balances b ON b.account_id = led.account_id WHERE COALESCE(b.balance, 0) <> led.bal
), g AS (SELECT DISTINCT entry_group_id FROM journal_entries WHERE effective_date >= DATE '2026-11-30'),
inv AS (
    SELECT 'JOURNAL_INVARIANT' AS issue_type, sha256('JOURNAL_INVARIANT|' || j.entry_group_id) AS issue_fingerprint, 'CRITICAL' AS severity,
           CAST(NULL AS VARCHAR) AS account_id, j.entry_group_id AS reference_id
    FROM journal_entries j JOIN g ON g.entry_group_id = j.entry_group_id
    GROUP BY j.entry_group_id, j.currency
    HAVING COALESCE(SUM(CASE WHEN direction = 'DEBIT' THEN amount END), 0) <> COALESCE(SUM(CASE WHEN direction = 'CREDIT' THEN amount END), 0)
)
SELECT issue_type, issue_fingerprint, MAX(severity) AS severity, MAX(account_id) AS account_id, MAX(reference_id) AS reference_id,
       CAST(COUNT(*) AS INTEGER) AS times_found
FROM (SELECT * FROM snap UNION ALL SELECT * FROM inv) GROUP BY issue_type, issue_fingerprint
