-- Unbalanced postings, and the one account whose snapshot still holds what each has lost.
WITH signed AS (
    SELECT *, CASE direction WHEN 'DEBIT' THEN amount WHEN 'CREDIT' THEN -amount END AS s FROM journal_entries
), broken AS (
    SELECT entry_group_id, currency, SUM(s) AS imbalance FROM signed GROUP BY ALL HAVING SUM(s) <> 0
), drifted AS (
    SELECT account_id, COALESCE(balance, 0) - COALESCE(total, 0) AS drift
    FROM account_balances FULL JOIN (SELECT account_id, SUM(s) AS total FROM signed GROUP BY account_id) USING (account_id)
), fits AS (
    SELECT b.entry_group_id, b.currency, d.account_id
    FROM broken b JOIN drifted d ON d.drift = -b.imbalance LEFT JOIN accounts own ON own.id = d.account_id
    WHERE EXISTS (
        SELECT 1 FROM journal_entries j LEFT JOIN accounts a ON a.id = j.account_id
        WHERE j.entry_group_id = b.entry_group_id AND (j.account_id = d.account_id OR a.customer_id = own.customer_id))
), sole AS (
    SELECT entry_group_id, currency, MIN(account_id) AS account_id FROM fits GROUP BY ALL
    HAVING COUNT(*) = 1 AND MIN(account_id) IN (SELECT account_id FROM fits GROUP BY account_id HAVING COUNT(*) = 1)
)
SELECT entry_group_id, currency, CAST(imbalance AS DECIMAL(20,8)) AS imbalance,
       CASE WHEN account_id IS NULL THEN 'MANUAL' ELSE 'CORRECTED' END AS status, account_id,
       CASE WHEN account_id IS NOT NULL THEN CASE WHEN imbalance < 0 THEN 'DEBIT' ELSE 'CREDIT' END END AS direction,
       CASE WHEN account_id IS NOT NULL THEN CAST(ABS(imbalance) AS DECIMAL(20,8)) END AS amount
FROM broken LEFT JOIN sole USING (entry_group_id, currency)
