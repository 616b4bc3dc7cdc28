-- Unsettled fill legs by the date their settlement falls due and currency.
WITH fills AS (
    SELECT j.id, j.effective_date, j.amount, j.currency
    FROM journal_entries j JOIN accounts a ON a.id = j.account_id AND a.type IN ('UNSETTLED_CASH_BUYS', 'UNSETTLED_CASH_SALES')
    WHERE j.event_type = 'ORDER_FILL' AND j.direction = 'DEBIT'
), open AS (
    SELECT f.* FROM fills f
    WHERE NOT EXISTS (
        SELECT 1 FROM journal_entries s WHERE s.event_type = 'SETTLEMENT_POSTED' AND s.idempotency_key LIKE '%-' || f.id
    )
)
SELECT CASE WHEN isodow(effective_date) <= 4 THEN effective_date + 2 WHEN isodow(effective_date) = 5 THEN effective_date + 4 END AS due_date,
       currency, COUNT(*) AS fills, CAST(SUM(amount) AS DECIMAL(20,8)) AS amount
FROM open GROUP BY ALL
