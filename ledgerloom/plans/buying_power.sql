-- Buying power per customer and currency from the balance snapshot.
WITH typed AS (
    SELECT a.customer_id, a.currency, a.type, COALESCE(b.balance, 0) AS balance
    FROM accounts a LEFT JOIN account_balances b ON b.account_id = a.id
), agg AS (
    SELECT customer_id, currency,
           CAST(COALESCE(SUM(CASE WHEN type = 'SETTLED_CASH' THEN balance END), 0) AS DECIMAL(20,8)) AS settled,
           CAST(COALESCE(SUM(CASE WHEN type = 'UNSETTLED_CASH_SALES' THEN balance END), 0) AS DECIMAL(20,8)) AS unsettled_sales,
           CAST(COALESCE(SUM(CASE WHEN type = 'UNSETTLED_CASH_BUYS' THEN balance END), 0) AS DECIMAL(20,8)) AS unsettled_buys,
           CAST(COALESCE(SUM(CASE WHEN type = 'RESERVED_CASH' THEN balance END), 0) AS DECIMAL(20,8)) AS reserved
    FROM typed GROUP BY customer_id, currency
)
SELECT *, CAST(GREATEST(settled + unsettled_sales - unsettled_buys - reserved, 0) AS DECIMAL(20,8)) AS buying_power
FROM agg
