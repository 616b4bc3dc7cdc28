-- Closed months whose settled-cash statement was changed by legs created after the close.
WITH legs AS (
    SELECT j.account_id, a.customer_id, a.currency, j.effective_date, CAST(timezone('UTC', j.created_at) AS DATE) AS made,
           CASE j.direction WHEN 'DEBIT' THEN j.amount WHEN 'CREDIT' THEN -j.amount END AS s
    FROM journal_entries j JOIN accounts a ON a.id = j.account_id AND a.type = 'SETTLED_CASH'
), months AS (
    SELECT CAST(UNNEST(generate_series(
        (SELECT date_trunc('month', timezone('UTC', MIN(created_at))) FROM journal_entries),
        (SELECT date_trunc('month', timezone('UTC', MAX(created_at))) FROM journal_entries), INTERVAL 1 MONTH)) AS DATE) AS month
)
SELECT account_id, month, customer_id, currency,
       CAST(COALESCE(SUM(s) FILTER (made <= last_day(month)), 0) AS DECIMAL(20,8)) AS issued_balance,
       COUNT(*) FILTER (made > last_day(month)) AS late_legs,
       CAST(SUM(s) FILTER (made > last_day(month)) AS DECIMAL(20,8)) AS late_amount,
       CAST(SUM(s) AS DECIMAL(20,8)) AS restated_balance
FROM legs JOIN months ON effective_date <= last_day(month)
GROUP BY ALL HAVING late_legs > 0
