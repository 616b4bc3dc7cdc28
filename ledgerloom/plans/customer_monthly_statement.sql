-- Settled-cash statement per account for November 2026.
WITH legs AS (
    SELECT account_id, event_type, effective_date >= DATE '2026-11-01' AS in_month,
           CASE direction WHEN 'DEBIT' THEN amount WHEN 'CREDIT' THEN -amount END AS s
    FROM journal_entries WHERE effective_date <= DATE '2026-11-30'
), per AS (
    SELECT account_id,
           COALESCE(SUM(CASE WHEN NOT in_month THEN s END), 0) AS opening_balance,
           COALESCE(SUM(CASE WHEN in_month AND event_type = 'VA_CREDITED' THEN s END), 0) AS deposits,
           COALESCE(SUM(CASE WHEN in_month AND event_type = 'ORDER_CREATED' THEN s END), 0) AS holds,
           COALESCE(SUM(CASE WHEN in_month AND event_type IN ('ORDER_CANCELLED', 'ORDER_REJECTED') THEN s END), 0) AS releases,
           COALESCE(SUM(CASE WHEN in_month AND event_type IN ('WITHDRAWAL_REQUESTED', 'WITHDRAWAL_CONFIRMED', 'WITHDRAWAL_REJECTED', 'WITHDRAWAL_TIMEOUT') THEN s END), 0) AS withdrawals,
           COALESCE(SUM(CASE WHEN in_month AND event_type NOT IN ('VA_CREDITED', 'ORDER_CREATED', 'ORDER_CANCELLED', 'ORDER_REJECTED', 'WITHDRAWAL_REQUESTED', 'WITHDRAWAL_CONFIRMED', 'WITHDRAWAL_REJECTED', 'WITHDRAWAL_TIMEOUT') THEN s END), 0) AS other
    FROM legs GROUP BY account_id
)
SELECT a.id AS account_id, a.customer_id, a.currency,
       CAST(opening_balance AS DECIMAL(20,8)) AS opening_balance, CAST(deposits AS DECIMAL(20,8)) AS deposits,
       CAST(holds AS DECIMAL(20,8)) AS holds, CAST(releases AS DECIMAL(20,8)) AS releases,
       CAST(withdrawals AS DECIMAL(20,8)) AS withdrawals, CAST(other AS DECIMAL(20,8)) AS other,
       CAST(opening_balance + deposits + holds + releases + withdrawals + other AS DECIMAL(20,8)) AS closing_balance
FROM accounts a JOIN per p ON p.account_id = a.id
WHERE a.type = 'SETTLED_CASH'
