-- Open orders with a fill leg on the trade date 2026-11-27.
SELECT o.reference_id, o.customer_id, o.state, 'SETTLEMENT_SKIPPED' AS issue_type, 'HIGH' AS severity,
       'order is non-terminal and was skipped for settlement; state=' || o.state AS reason
FROM order_states o
WHERE o.state IN ('HOLD', 'PARTIALLY_FILLED')
  AND EXISTS (SELECT 1 FROM journal_entries j WHERE j.event_type = 'ORDER_FILL' AND j.reference_id = o.reference_id AND j.effective_date = DATE '2026-11-27')
