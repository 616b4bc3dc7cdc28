-- State of each order and withdrawal, read off its postings in the journal.
WITH postings AS (
    SELECT event_type, reference_id AS id, MAX(created_at) AS posted,
           GREATEST(COALESCE(SUM(amount) FILTER (direction = 'DEBIT'), 0), COALESCE(SUM(amount) FILTER (direction = 'CREDIT'), 0)) AS amount
    FROM journal_entries WHERE reference_id IS NOT NULL GROUP BY entry_group_id, event_type, reference_id
), orders AS (
    SELECT id, COALESCE(SUM(amount) FILTER (event_type = 'ORDER_FILL'), 0) AS filled, SUM(amount) FILTER (event_type = 'ORDER_CREATED') AS held,
           BOOL_OR(event_type = 'ORDER_REJECTED') AS rejected, BOOL_OR(event_type = 'ORDER_CANCELLED') AS cancelled, MAX(posted) AS posted
    FROM postings WHERE event_type IN ('ORDER_CREATED', 'ORDER_FILL', 'ORDER_CANCELLED', 'ORDER_REJECTED') GROUP BY id
), withdrawals AS (
    SELECT id, SUM(amount) FILTER (event_type = 'WITHDRAWAL_REQUESTED') AS amount, LIST(event_type) AS types, MAX(posted) AS posted
    FROM postings WHERE starts_with(event_type, 'WITHDRAWAL_') GROUP BY id
)
SELECT 'ORDER' AS kind, id,
       CASE WHEN rejected AND filled = 0 THEN 'REJECTED' WHEN rejected OR cancelled THEN 'CANCELLED'
            WHEN filled >= COALESCE(held, filled) THEN 'FILLED' WHEN filled > 0 THEN 'PARTIALLY_FILLED' ELSE 'HOLD' END AS state,
       CAST(COALESCE(held, filled) AS DECIMAL(20,8)) AS amount, CAST(filled AS DECIMAL(20,8)) AS filled_amount, posted AS updated_at
FROM orders
UNION ALL
SELECT 'WITHDRAWAL', id,
       CASE WHEN list_contains(types, 'WITHDRAWAL_CONFIRMED') THEN 'CONFIRMED' WHEN list_contains(types, 'WITHDRAWAL_REJECTED') THEN 'REJECTED'
            WHEN list_contains(types, 'WITHDRAWAL_TIMEOUT') THEN 'TIMED_OUT' ELSE 'PENDING' END,
       CAST(amount AS DECIMAL(20,8)), NULL, posted
FROM withdrawals WHERE amount IS NOT NULL
