-- End-of-day balance per account and effective date with legs.
WITH days AS (
    SELECT account_id, effective_date,
           COALESCE(SUM(CASE WHEN direction = 'DEBIT' THEN amount END), 0) AS day_debits,
           COALESCE(SUM(CASE WHEN direction = 'CREDIT' THEN amount END), 0) AS day_credits,
           SUM(CASE direction WHEN 'DEBIT' THEN amount WHEN 'CREDIT' THEN -amount END) AS net
    FROM journal_entries GROUP BY account_id, effective_date
)
SELECT account_id, effective_date, CAST(day_debits AS DECIMAL(20,8)) AS day_debits, CAST(day_credits AS DECIMAL(20,8)) AS day_credits,
       CAST(SUM(net) OVER (PARTITION BY account_id ORDER BY effective_date) AS DECIMAL(20,8)) AS closing_balance
FROM days
