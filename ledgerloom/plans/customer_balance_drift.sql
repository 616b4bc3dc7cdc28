-- Snapshot minus journal balance per customer and currency, where nonzero.
WITH j AS (
    SELECT account_id, SUM(CASE direction WHEN 'DEBIT' THEN amount WHEN 'CREDIT' THEN -amount END) AS bal FROM journal_entries GROUP BY 1
), d AS (
    SELECT COALESCE(b.account_id, j.account_id) AS account_id, COALESCE(b.balance, 0) - COALESCE(j.bal, 0) AS drift
    FROM account_balances b FULL OUTER JOIN j ON j.account_id = b.account_id
)
SELECT a.customer_id, a.currency, COUNT(*) AS drifted_accounts, CAST(SUM(d.drift) AS DECIMAL(20,8)) AS drift
FROM d LEFT JOIN accounts a ON a.id = d.account_id WHERE d.drift <> 0 GROUP BY ALL
