-- Accounts where the stored snapshot and the rebuilt balance differ, a missing side counting 0.
WITH r AS (
    SELECT account_id, SUM(CASE direction WHEN 'DEBIT' THEN amount WHEN 'CREDIT' THEN -amount END) AS bal FROM journal_entries GROUP BY account_id
), j AS (
    SELECT COALESCE(s.account_id, r.account_id) AS account_id,
           CAST(COALESCE(s.balance, 0) AS DECIMAL(20,8)) AS snapshot_balance, CAST(COALESCE(r.bal, 0) AS DECIMAL(20,8)) AS rebuilt_balance,
           s.account_id IS NOT NULL AS in_snapshot, r.account_id IS NOT NULL AS in_journal
    FROM account_balances s FULL OUTER JOIN r ON r.account_id = s.account_id
)
SELECT account_id, snapshot_balance, rebuilt_balance, CAST(snapshot_balance - rebuilt_balance AS DECIMAL(20,8)) AS difference, in_snapshot, in_journal
FROM j WHERE snapshot_balance <> rebuilt_balance
