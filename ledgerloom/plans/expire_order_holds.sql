-- Open orders idle since before 2026-11-30T00:00:00Z with complete ownership, oldest first.
SELECT reference_id, customer_id, currency, held_amount, filled_amount, CAST(held_amount - filled_amount AS DECIMAL(20,8)) AS release_amount,
       updated_at, 'ORDER_CANCELLED-' || reference_id || '-v1' AS idempotency_key,
       CAST(ROW_NUMBER() OVER (ORDER BY updated_at, reference_id) AS INTEGER) AS expiry_rank
FROM order_states
WHERE state IN ('HOLD', 'PARTIALLY_FILLED') AND customer_id IS NOT NULL AND settled_cash_account_id IS NOT NULL
  AND reserved_cash_account_id IS NOT NULL AND unsettled_cash_buys_account_id IS NOT NULL
  AND updated_at < TIMESTAMPTZ '2026-11-30 00:00:00+00'
