-- Due fills on 2026-11-27 that cannot settle for a missing omnibus or target account.
WITH c AS (
    SELECT j.id AS journal_entry_id, j.reference_id, o.customer_id, om.id AS omnibus_account_id,
           CASE WHEN a.type = 'UNSETTLED_CASH_BUYS' THEN o.unsettled_cash_buys_account_id ELSE o.unsettled_cash_sales_account_id END AS target_account_id
    FROM journal_entries j
    JOIN accounts a ON a.id = j.account_id AND a.type IN ('UNSETTLED_CASH_BUYS', 'UNSETTLED_CASH_SALES')
    JOIN order_states o ON o.reference_id = j.reference_id
    LEFT JOIN accounts om ON om.customer_id = o.customer_id AND om.currency = o.currency AND om.type = 'BROKERAGE_OMNIBUS' AND om.status = 'ACTIVE'
    WHERE j.event_type = 'ORDER_FILL' AND j.direction = 'DEBIT' AND j.effective_date = DATE '2026-11-27'
)
SELECT journal_entry_id, 'SETTLEMENT_SKIPPED' AS issue_type, 'HIGH' AS severity, reference_id, customer_id,
       'missing brokerage omnibus or unsettled cash account target' AS reason
FROM c WHERE omnibus_account_id IS NULL OR target_account_id IS NULL
