-- The twenty accounts with the most journal legs, ties by account id.
WITH counts AS (
    SELECT account_id, COUNT(*) AS legs,
           CAST(COALESCE(SUM(CASE WHEN direction = 'DEBIT' THEN amount END), 0) AS DECIMAL(20,8)) AS debit_total,
           CAST(COALESCE(SUM(CASE WHEN direction = 'CREDIT' THEN amount END), 0) AS DECIMAL(20,8)) AS credit_total
    FROM journal_entries GROUP BY account_id
), ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY legs DESC, account_id) AS INTEGER) AS rank FROM counts
)
SELECT r.rank, r.account_id, a.customer_id, a.type, r.legs, r.debit_total, r.credit_total
FROM ranked r LEFT JOIN accounts a ON a.id = r.account_id
WHERE r.rank <= 20
