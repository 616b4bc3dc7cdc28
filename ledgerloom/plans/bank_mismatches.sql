-- Snapshot settled cash per currency against the bank total for 2026-12-01.
WITH bank AS (
    SELECT DISTINCT currency, CAST(total_settled_cash AS DECIMAL(30,8)) AS bank_total FROM bank_statements
    WHERE statement_date = DATE '2026-12-01' AND total_settled_cash IS NOT NULL
), internal AS (
    SELECT a.currency, SUM(COALESCE(b.balance, 0)) AS total
    FROM accounts a LEFT JOIN account_balances b ON b.account_id = a.id
    WHERE a.type = 'SETTLED_CASH' GROUP BY a.currency
), cmp AS (
    SELECT bank.currency, CAST(COALESCE(internal.total, 0) AS DECIMAL(30,8)) AS internal_total, bank.bank_total
    FROM bank LEFT JOIN internal ON internal.currency = bank.currency
)
SELECT currency, internal_total, bank_total, 'BANK_STATEMENT_MISMATCH' AS issue_type, 'HIGH' AS severity,
       sha256('BANK_STATEMENT_MISMATCH|' || currency || '|' || CAST(internal_total AS VARCHAR) || '|' || CAST(bank_total AS VARCHAR)) AS issue_fingerprint
FROM cmp WHERE internal_total <> bank_total
