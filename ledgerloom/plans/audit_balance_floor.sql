-- Negative snapshots on the five floored account types.
SELECT b.account_id, a.type, b.balance
FROM account_balances b JOIN accounts a ON a.id = b.account_id
WHERE a.type IN ('SETTLED_CASH', 'RESERVED_CASH', 'UNSETTLED_CASH_BUYS', 'UNSETTLED_CASH_SALES', 'SETTLEMENT_PENDING')
  AND b.balance < 0
