-- Reserved-cash journal balance against the remaining holds of open orders.
WITH holds AS (
    SELECT reserved_cash_account_id,
           COALESCE(SUM(CASE WHEN state IN ('HOLD', 'PARTIALLY_FILLED') THEN held_amount - filled_amount END), 0) AS open_holds
    FROM order_states WHERE reserved_cash_account_id IS NOT NULL GROUP BY reserved_cash_account_id
), sums AS (
    SELECT account_id, SUM(CASE direction WHEN 'DEBIT' THEN amount WHEN 'CREDIT' THEN -amount END) AS bal
    FROM journal_entries GROUP BY account_id
)
SELECT h.reserved_cash_account_id,
       CAST(COALESCE(s.bal, 0) AS DECIMAL(20,8)) AS reserved_balance,
       CAST(h.open_holds AS DECIMAL(20,8)) AS open_holds,
       CAST(COALESCE(s.bal, 0) - h.open_holds AS DECIMAL(20,8)) AS difference,
       COALESCE(s.bal, 0) - h.open_holds = 0 AS matches
FROM holds h LEFT JOIN sums s ON s.account_id = h.reserved_cash_account_id
