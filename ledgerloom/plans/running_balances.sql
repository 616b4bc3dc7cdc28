-- Balance of each leg's account right after the leg, ordered by seq then leg_no.
SELECT id, account_id, seq, leg_no,
       CAST(CASE direction WHEN 'DEBIT' THEN amount WHEN 'CREDIT' THEN -amount END AS DECIMAL(20,8)) AS signed_amount,
       CAST(SUM(CASE direction WHEN 'DEBIT' THEN amount WHEN 'CREDIT' THEN -amount END)
            OVER (PARTITION BY account_id ORDER BY seq, leg_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,8)) AS balance_after
FROM journal_entries
