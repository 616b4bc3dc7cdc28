-- Signed journal sum per account, version 0, no last entry id.
SELECT account_id, CAST(SUM(CASE direction WHEN 'DEBIT' THEN amount WHEN 'CREDIT' THEN -amount END) AS DECIMAL(20,8)) AS balance,
       CAST(0 AS BIGINT) AS version, CAST(NULL AS VARCHAR) AS last_entry_id
FROM journal_entries GROUP BY account_id
