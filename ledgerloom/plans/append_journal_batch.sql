-- Per month of effective date: legs and debit and credit totals of the stored journal.
SELECT strftime(effective_date, '%Y-%m') AS effective_month, COUNT(*) AS legs,
       CAST(COALESCE(SUM(CASE WHEN direction = 'DEBIT' THEN amount END), 0) AS DECIMAL(30,8)) AS debit_total,
       CAST(COALESCE(SUM(CASE WHEN direction = 'CREDIT' THEN amount END), 0) AS DECIMAL(30,8)) AS credit_total
FROM journal_entries GROUP BY 1
