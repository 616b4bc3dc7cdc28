-- Journal-derived balance per customer and currency for each account type.
WITH sums AS (
    SELECT account_id, SUM(CASE direction WHEN 'DEBIT' THEN amount WHEN 'CREDIT' THEN -amount END) AS bal
    FROM journal_entries GROUP BY account_id
), typed AS (
    SELECT a.customer_id, a.currency, a.type, s.bal FROM accounts a LEFT JOIN sums s ON s.account_id = a.id
)
SELECT customer_id, currency,
       CAST(COALESCE(SUM(CASE WHEN type = 'SETTLED_CASH' THEN bal END), 0) AS DECIMAL(20,8)) AS settled_cash,
       CAST(COALESCE(SUM(CASE WHEN type = 'RESERVED_CASH' THEN bal END), 0) AS DECIMAL(20,8)) AS reserved_cash,
       CAST(COALESCE(SUM(CASE WHEN type = 'UNSETTLED_CASH_BUYS' THEN bal END), 0) AS DECIMAL(20,8)) AS unsettled_cash_buys,
       CAST(COALESCE(SUM(CASE WHEN type = 'UNSETTLED_CASH_SALES' THEN bal END), 0) AS DECIMAL(20,8)) AS unsettled_cash_sales,
       CAST(COALESCE(SUM(CASE WHEN type = 'SETTLEMENT_PENDING' THEN bal END), 0) AS DECIMAL(20,8)) AS settlement_pending,
       CAST(COALESCE(SUM(CASE WHEN type = 'BROKERAGE_OMNIBUS' THEN bal END), 0) AS DECIMAL(20,8)) AS brokerage_omnibus
FROM typed GROUP BY customer_id, currency
