-- Fills due for settlement on 2026-12-01: ORDER_FILL DEBIT legs on unsettled accounts dated 2026-11-27.
SELECT j.id AS journal_entry_id, j.reference_id, o.customer_id, j.amount, j.currency, a.type AS source_account_type,
       o.state AS order_state, om.id AS omnibus_account_id,
       CASE WHEN a.type = 'UNSETTLED_CASH_BUYS' THEN o.unsettled_cash_buys_account_id ELSE o.unsettled_cash_sales_account_id END AS target_account_id
FROM journal_entries j
JOIN accounts a ON a.id = j.account_id AND a.type IN ('UNSETTLED_CASH_BUYS', 'UNSETTLED_CASH_SALES')
JOIN order_states o ON o.reference_id = j.reference_id
LEFT JOIN accounts om ON om.customer_id = o.customer_id AND om.currency = o.currency AND om.type = 'BROKERAGE_OMNIBUS' AND om.status = 'ACTIVE'
WHERE j.event_type = 'ORDER_FILL' AND j.direction = 'DEBIT' AND j.effective_date = DATE '2026-11-27'
