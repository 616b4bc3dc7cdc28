-- Entry groups with a leg dated on or after 2026-11-30 whose debits and credits differ in a currency.
WITH imp AS (SELECT DISTINCT entry_group_id FROM journal_entries WHERE effective_date >= DATE '2026-11-30'),
t AS (
    SELECT j.entry_group_id, j.currency,
           CAST(COALESCE(SUM(CASE WHEN direction = 'DEBIT' THEN amount END), 0) AS DECIMAL(20,8)) AS total_debit,
           CAST(COALESCE(SUM(CASE WHEN direction = 'CREDIT' THEN amount END), 0) AS DECIMAL(20,8)) AS total_credit
    FROM journal_entries j JOIN imp ON imp.entry_group_id = j.entry_group_id GROUP BY j.entry_group_id, j.currency
)
SELECT *, 'JOURNAL_INVARIANT' AS issue_type, 'CRITICAL' AS severity, sha256('JOURNAL_INVARIANT|' || entry_group_id) AS issue_fingerprint
FROM t WHERE total_debit <> total_credit
