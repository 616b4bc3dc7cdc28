WITH broken AS (
    SELECT DISTINCT entry_group_id FROM (
        SELECT entry_group_id FROM journal_entries GROUP BY entry_group_id, currency
        HAVING coalesce(sum(amount) FILTER (direction = 'DEBIT'), 0) <> coalesce(sum(amount) FILTER (direction = 'CREDIT'), 0))
), affected AS (
    SELECT reference_id, count(DISTINCT entry_group_id) AS broken_groups
    FROM journal_entries WHERE reference_id IS NOT NULL AND entry_group_id IN (SELECT entry_group_id FROM broken)
    GROUP BY reference_id
)
SELECT f.id AS journal_entry_id, f.reference_id, f.amount, f.currency,
       CASE WHEN isodow(f.effective_date) <= 4 THEN f.effective_date + 2
            WHEN isodow(f.effective_date) = 5 THEN f.effective_date + 4 END AS due_date,
       a.broken_groups
FROM journal_entries f JOIN affected a USING (reference_id)
WHERE f.event_type = 'ORDER_FILL' AND f.direction = 'DEBIT'
  AND f.account_id IN (SELECT id FROM accounts WHERE type IN ('UNSETTLED_CASH_BUYS', 'UNSETTLED_CASH_SALES'))
  AND NOT EXISTS (SELECT 1 FROM journal_entries s
                  WHERE s.event_type = 'SETTLEMENT_POSTED' AND ends_with(s.idempotency_key, '-' || f.id))
