-- Daily trial balance per effective date and leg currency.
SELECT effective_date, currency, COUNT(*) AS legs,
       CAST(COALESCE(SUM(CASE WHEN direction = 'DEBIT' THEN amount END), 0) AS DECIMAL(20,8)) AS total_debits,
       CAST(COALESCE(SUM(CASE WHEN direction = 'CREDIT' THEN amount END), 0) AS DECIMAL(20,8)) AS total_credits,
       CAST(COALESCE(SUM(CASE WHEN direction = 'DEBIT' THEN amount END), 0) - COALESCE(SUM(CASE WHEN direction = 'CREDIT' THEN amount END), 0) AS DECIMAL(20,8)) AS difference
FROM journal_entries GROUP BY effective_date, currency
