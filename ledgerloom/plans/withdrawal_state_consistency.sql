-- Stored withdrawal status and amount against the postings that reference them.
WITH j AS (
    SELECT reference_id,
           BOOL_OR(event_type = 'WITHDRAWAL_CONFIRMED') AS c, BOOL_OR(event_type = 'WITHDRAWAL_REJECTED') AS r,
           BOOL_OR(event_type = 'WITHDRAWAL_TIMEOUT') AS t, BOOL_OR(event_type = 'WITHDRAWAL_REQUESTED') AS q,
           COALESCE(SUM(CASE WHEN event_type = 'WITHDRAWAL_REQUESTED' AND direction = 'DEBIT' THEN amount END), 0) AS journal_amount
    FROM journal_entries
    WHERE event_type IN ('WITHDRAWAL_REQUESTED', 'WITHDRAWAL_CONFIRMED', 'WITHDRAWAL_REJECTED', 'WITHDRAWAL_TIMEOUT') AND reference_id IS NOT NULL
    GROUP BY reference_id
), s AS (
    SELECT w.id, w.status, w.amount,
           CASE WHEN j.c THEN 'CONFIRMED' WHEN j.r THEN 'REJECTED' WHEN j.t THEN 'TIMED_OUT' WHEN j.q THEN 'PENDING' ELSE 'NONE' END AS journal_status,
           CAST(COALESCE(j.journal_amount, 0) AS DECIMAL(20,8)) AS journal_amount
    FROM withdrawal_requests w LEFT JOIN j ON j.reference_id = w.id
)
SELECT id, status, journal_status, amount, journal_amount FROM s WHERE status <> journal_status OR amount <> journal_amount
